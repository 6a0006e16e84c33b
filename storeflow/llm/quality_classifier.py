"""Quality scoring with a Naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by binary n-gram features over words and word shapes. Shapes capture all-caps text,
lists and repeated words in any language. Each feature is scaled by its log-count ratio between the classes,
and a linear model is trained on the hinge loss by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storeflow.llm.batches import (
    TokenizedTexts,
    hash_strings,
    map_column,
    ngram_hashes,
    iter_slices,
    sanitize_text,
)
from storeflow.llm.labelled import THRESHOLD, TrainingSample, sigmoid, with_scores

WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3, 4)
# A word shape keeps punctuation and collapses each run of these classes to one symbol: "Hello," becomes "Aa,".
SHAPE_SIGNS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_SATURATED_LOGIT = 30.0


class QualityModel(NamedTuple):
    """Log-count ratio and weight per n-gram hash bucket. Weights and bias are scaled to produce log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit(
    sample: TrainingSample, cost: float = 1.0, tolerance: float = 0.1, n_folds: int = 3
) -> QualityModel:
    """Train the NBSVM, with `cost` as the penalty for margin violations (the SVM's C parameter).

    Margins are calibrated to probabilities by Platt scaling with `n_folds`-fold cross-validation (Platt,
    1999). A single-class sample gives a model that always predicts that class; an empty sample gives one
    that always scores 0.5.
    """
    if not sample.has_both_classes:
        zeros = np.zeros(_BUCKETS, np.float32)
        return QualityModel(
            zeros,
            zeros,
            _SATURATED_LOGIT * float(sample.weights @ (2 * sample.labels - 1)),
        )

    features = []
    for batch in iter_slices(sample.texts):
        text_indices, buckets = _extract_ngram_features(batch)
        features += np.split(
            buckets, np.searchsorted(text_indices, np.arange(1, len(batch)))
        )

    def fit_subset(rows: np.ndarray) -> QualityModel:
        return _fit_svm(
            [features[row] for row in rows], sample.labels[rows], cost, tolerance
        )

    rows_by_label = np.argsort(sample.labels, kind="stable")
    margins = np.zeros(len(features))
    for fold in range(n_folds):
        held_out = rows_by_label[fold::n_folds]
        ratios, weights, bias = fit_subset(np.setdiff1d(rows_by_label, held_out))
        margins[held_out] = [
            weights[features[row]] @ _l2_normalize(ratios[features[row]]) + bias
            for row in held_out
        ]
    slope, intercept = _fit_sigmoid(margins, sample)
    ratios, weights, bias = fit_subset(rows_by_label)
    return QualityModel(
        ratios.astype(np.float32),
        (slope * weights).astype(np.float32),
        slope * bias + intercept,
    )


def score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that the full text is of good quality, and `predicted`.

    Requires no shuffle, and the model has a fixed size of 8 MB. Null texts and texts with no words
    are scored from the bias alone. Identical texts get identical scores.
    """
    return with_scores(
        docs,
        map_column(
            sanitize_text(), lambda: partial(_predict_probabilities, model), "double"
        ),
        threshold,
    )


def _predict_probabilities(model: QualityModel, texts: pa.Array) -> pa.Array:
    text_indices, buckets = _extract_ngram_features(texts)
    feature_values = model.ratios[buckets].astype(float)
    norms = np.sqrt(np.bincount(text_indices, feature_values**2, len(texts)))
    dot_products = np.bincount(
        text_indices, feature_values * model.weights[buckets], len(texts)
    )
    return pa.array(sigmoid(dot_products / np.where(norms > 0, norms, 1) + model.bias))


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram bucket) pairs as two parallel arrays."""
    words = TokenizedTexts.of(texts)
    shapes = words.vocabulary
    for pattern, symbol in SHAPE_SIGNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = ~hash_strings(shapes)[words.codes]
    # Assign a reserved shape to any word that repeats the previous word.
    shapes[1:][(np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)] = 0
    word_hashes = hash_strings(
        pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    )[words.codes]
    ngrams = [ngram_hashes(word_hashes, words.owners, n) for n in WORD_NGRAMS]
    ngrams += [ngram_hashes(shapes, words.owners, n) for n in SHAPE_NGRAMS]
    hashes, text_indices = map(np.concatenate, zip(*ngrams))
    packed_keys = np.sort(
        text_indices << _BUCKET_BITS
        | (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
    )
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    return packed_keys >> _BUCKET_BITS, packed_keys & (_BUCKETS - 1)


def _fit_svm(
    features: list[np.ndarray], labels: np.ndarray, cost: float, tolerance: float
) -> QualityModel:
    """Scale the binary features, then run dual coordinate descent until it converges to within `tolerance`."""
    ratios = _log_count_ratios(features, labels)
    vectors = [_l2_normalize(ratios[buckets]) for buckets in features]
    signs = 2 * labels - 1
    duals = np.zeros(len(features))
    # The bias is the weight of a constant feature, which adds 1 to every squared norm.
    hessian_diag = [vector @ vector + 1 for vector in vectors]
    weights = np.zeros(_BUCKETS)
    bias = 0.0
    max_violation = np.inf
    rng = np.random.default_rng(0)
    while max_violation > tolerance:
        max_violation = 0.0
        for row in rng.permutation(len(features)):
            gradient = signs[row] * (weights[features[row]] @ vectors[row] + bias) - 1
            delta = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if delta:
                duals[row] += delta
                weights[features[row]] += delta * signs[row] * vectors[row]
                bias += delta * signs[row]
                max_violation = max(max_violation, abs(delta) * hessian_diag[row])
    return QualityModel(ratios, weights, bias)


def _log_count_ratios(features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each bucket's smoothed frequency in good versus bad texts; 0 for unseen buckets."""
    counts = np.zeros((2, _BUCKETS))
    for buckets, label in zip(features, labels):
        counts[label][buckets] += 1
    # Smooth in proportion to class size so that rare n-grams don't favour the minority class.
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    bad, good = counts / class_proportions + 2
    return np.log(good / bad)


def _fit_sigmoid(margins: np.ndarray, sample: TrainingSample) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using Newton's method with step halving."""
    n_positive = sample.labels.sum()
    targets = np.where(
        sample.labels,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(margins) - n_positive + 2),
    )
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)

    def loss(coefs: np.ndarray) -> float:
        return sample.weights @ (
            np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs)
        )

    coefs, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-6:
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (
            sample.weights * probs * (1 - probs)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (sample.weights * (probs - targets)))
        while step.any() and loss(coefs - step) >= loss(coefs):
            step /= 2
        coefs -= step
    # On tiny samples the folds can disagree and give a non-positive slope; fall back to the raw margins.
    return tuple(coefs) if coefs[0] > 0 else (1.0, 0.0)


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)
