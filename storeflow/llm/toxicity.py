"""Toxicity scoring with a fastText-style bag of subwords (Joulin et al., 2017; Bojanowski et al., 2017).

A word's subwords are the word itself and its character n-grams. Each subword has an embedding, and a text
is classified by a softmax layer over its mean embedding. The embeddings and softmax layer are trained
jointly. An unseen misspelling still shares most of its n-grams with the word seen in training.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storeflow.llm.batches import (
    TokenizedTexts,
    as_numpy,
    hash_strings,
    map_column,
    ngram_hashes,
    concat_ranges,
    iter_slices,
    sanitize_text,
)
from storeflow.llm.labelled import THRESHOLD, TrainingSample, sigmoid, with_scores

NGRAM_LENGTHS = (3, 4, 5, 6)

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
# Training expands every word occurrence into its subwords, so it processes the texts in smaller slices.
_TRAINING_SLICE_BYTES = 1 << 16
_TRAINING_THREADS = 4
# The largest G statistic expected by chance among 100,000 subwords.
_G_TEST_NOISE_LEVEL = 20.0
# Embeddings whose learning rate would be below this fraction of the maximum are left at zero.
_MIN_LEARNING_RATE_SCALE = 1e-3
_SATURATED_LOGIT = 30.0


class ToxicityModel(NamedTuple):
    """Embeddings for the selected subword buckets (all others are zero), and the softmax layer's weights and bias."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit(
    sample: TrainingSample,
    embedding_dim: int = 16,
    max_features: int = 20_000,
    steps: int = 100,
    learning_rate: float = 2.0,
) -> ToxicityModel:
    """Minimize the sample's cross-entropy with Adam for `steps` iterations. Training is deterministic.

    Insults make up only a few words of a text, so the model could overfit to its other rare words.
    To prevent this, only the top `max_features` subwords by G statistic can get an embedding, each with a
    learning rate scaled by how informative it is. A single-class sample gives a model that always
    predicts that class; an empty sample gives one that always predicts non-toxic.
    """
    weights = np.random.default_rng(0).normal(size=(embedding_dim, 2))
    if not sample.has_both_classes:
        bias = _SATURATED_LOGIT * np.eye(2)[int(sample.labels.any())]
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros((0, embedding_dim)), weights, bias
        )

    buckets, lr_scale = _select_informative_buckets(sample, max_features)
    rows, columns, frequencies = _build_feature_matrix(sample.texts, buckets)
    targets = np.eye(2)[sample.labels]
    embeddings, bias = np.zeros((len(buckets), embedding_dim)), np.log(
        sample.weights @ targets
    )
    learning_rates = (
        learning_rate * lr_scale[:, None],
        learning_rate,
        learning_rate / 20,
    )
    optimizers = [
        _AdamOptimizer(params, lr)
        for params, lr in zip((embeddings, weights, bias), learning_rates)
    ]
    for _ in range(steps):
        # Both layers are linear, so embeddings can be projected to class logits before averaging.
        logits = (
            _sparse_matmul(
                rows, columns, frequencies, embeddings @ weights, len(targets)
            )
            + bias
        )
        probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        errors = (probs - targets) * sample.weights[:, None]
        bucket_grads = _sparse_matmul(columns, rows, frequencies, errors, len(buckets))
        for optimizer, gradient in zip(
            optimizers,
            (bucket_grads @ weights.T, embeddings.T @ bucket_grads, errors.sum(axis=0)),
        ):
            optimizer.step(gradient)
    return ToxicityModel(buckets, embeddings, weights, bias)


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and `predicted`. Requires no shuffle.

    Null texts and texts with no words are scored from the bias alone. Identical texts get identical scores.
    """
    # A two-class softmax depends only on the difference between the logits.
    buckets = model.buckets
    logit_diffs = model.vectors @ (model.weights[:, 1] - model.weights[:, 0])
    bias = model.bias[1] - model.bias[0]

    def build_predictor():
        bucket_logits = np.zeros(_BUCKETS, np.float32)
        bucket_logits[buckets] = logit_diffs
        return partial(_predict_probabilities, bucket_logits, bias)

    return with_scores(
        docs, map_column(sanitize_text(), build_predictor, "double"), threshold
    )


def _predict_probabilities(pulls: np.ndarray, bias: float, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    buckets, word_indices = _hash_subwords(words.vocabulary)
    logit_sums = words.totals(np.bincount(word_indices, pulls[buckets]))
    return pa.array(
        sigmoid(
            logit_sums / np.maximum(words.totals(np.bincount(word_indices)), 1) + bias
        )
    )


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each subword's hash bucket and word index, ignoring case and leading or trailing punctuation."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation)
    vocab_indices = np.arange(len(normalized))
    delimited = f"<{'><'.join(as_numpy(normalized))}>" if len(normalized) else ""
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
    char_to_word = np.repeat(vocab_indices, as_numpy(pc.utf8_length(normalized)) + 2)
    subwords = [
        (hash_strings(normalized), vocab_indices),
        *(ngram_hashes(code_points, char_to_word, n) for n in NGRAM_LENGTHS),
    ]
    hashes, word_indices = map(np.concatenate, zip(*subwords))
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64), word_indices


def _build_subword_bags(
    texts: pa.Array, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, bucket, frequency) arrays for the buckets selected by `bucket_mask`.

    Frequencies are relative to the text's total subword count, including unselected buckets.
    """
    words = TokenizedTexts.of(texts)
    buckets, word_indices = _hash_subwords(words.vocabulary)
    bag_sizes = words.totals(np.bincount(word_indices))
    buckets, word_indices = (
        buckets[bucket_mask[buckets]],
        word_indices[bucket_mask[buckets]],
    )
    n_subwords = np.bincount(word_indices, minlength=len(words.vocabulary))
    positions = concat_ranges(
        (np.cumsum(n_subwords) - n_subwords)[words.codes], n_subwords[words.codes]
    )
    packed_keys = (
        np.repeat(words.owners, n_subwords[words.codes]) * _BUCKETS
        + buckets[np.argsort(word_indices)][positions]
    )
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    rows, buckets = np.divmod(unique_keys, _BUCKETS)
    return rows, buckets, counts / bag_sizes[rows]


def _build_feature_matrix(texts: pa.Array, buckets: np.ndarray) -> list[np.ndarray]:
    """Return the subword bags as a COO matrix (rows, columns, values), with one column per sorted bucket."""
    bucket_mask = np.bincount(buckets, minlength=_BUCKETS) > 0

    def build_entries(batch: pa.Array) -> tuple[np.ndarray, ...]:
        rows, batch_buckets, frequencies = _build_subword_bags(batch, bucket_mask)
        return (
            rows + batch.offset - texts.offset,
            np.searchsorted(buckets, batch_buckets),
            frequencies,
        )

    return [
        np.concatenate(arrays) for arrays in zip(*_map_slices(build_entries, texts))
    ]


def _map_slices(func: Callable, texts: pa.Array) -> Iterator:
    with ThreadPoolExecutor(_TRAINING_THREADS) as pool:
        yield from pool.map(func, iter_slices(texts, _TRAINING_SLICE_BYTES))


def _select_informative_buckets(
    sample: TrainingSample, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `limit` buckets by G-test against the label. Return them sorted, with learning rate scales in [0, 1]."""
    all_buckets = np.ones(_BUCKETS, bool)
    doc_freqs = np.zeros((2, _BUCKETS), np.int32)
    for label in (0, 1):
        for batch_buckets in _map_slices(
            lambda batch: _build_subword_bags(batch, all_buckets)[1],
            sample.texts.filter(sample.labels == label),
        ):
            np.add.at(doc_freqs[label], batch_buckets, np.int32(1))
    seen = np.flatnonzero(doc_freqs.any(axis=0))
    counts = doc_freqs[:, seen].T
    class_proportions = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    expected = counts.sum(axis=1, keepdims=True) * class_proportions
    g_stats = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    top_k = np.sort(np.argsort(-g_stats, kind="stable")[:limit])
    rates = counts[top_k] / class_proportions + 2
    lr_scale = (g_stats[top_k] / (g_stats[top_k] + _G_TEST_NOISE_LEVEL)) ** 4 * np.abs(
        np.log(rates[:, 1] / rates[:, 0])
    )
    lr_scale /= lr_scale.max(initial=np.finfo(float).tiny)
    return (
        seen[top_k][lr_scale >= _MIN_LEARNING_RATE_SCALE],
        lr_scale[lr_scale >= _MIN_LEARNING_RATE_SCALE],
    )


def _sparse_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
):
    return np.stack(
        [
            np.bincount(rows, values * dense_col[columns], n_rows)
            for dense_col in dense.T
        ],
        axis=1,
    )


class _AdamOptimizer:
    """Adam optimizer that updates a single parameter array in place (Kingma and Ba, 2015)."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, params: np.ndarray, learning_rate: np.ndarray | float):
        self._values, self._rate = params, learning_rate
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient**2 - self._square)
        first_moment = self._mean / (1 - self._MEAN_DECAY**self._steps)
        second_moment = self._square / (1 - self._SQUARE_DECAY**self._steps)
        self._values -= self._rate * first_moment / (np.sqrt(second_moment) + 1e-12)
