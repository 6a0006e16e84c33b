"""Test the toxicity and quality classifiers on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from storeflow.llm import quality_classifier, queries, toxicity
from storeflow.llm.documents import read_table
from storeflow.llm.labelled import TrainingSample, draw_sample, load_model, save_model
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    TEXT_SCHEMA,
    make_toxic_text,
    make_text,
    make_symbol_heavy_text,
    write_corpus,
)
from tests.support import data_dir, to_tuples, to_multiset

CLASSIFIERS = pytest.mark.parametrize(
    "classifier", [toxicity, quality_classifier], ids=["toxicity", "quality"]
)


def make_sample(negatives: list[str], positives: list[str]) -> TrainingSample:
    labels = np.repeat([0, 1], [len(negatives), len(positives)])
    return TrainingSample(
        pa.array(negatives + positives, pa.string()),
        labels,
        np.ones(len(labels)) / max(len(labels), 1),
    )


@pytest.mark.parametrize(
    ("job", "label", "rare"),
    [(queries.toxicity_scores, "toxic", 1), (queries.quality_scores, "quality", 0)],
)
def test_minority_class_precision_and_recall_on_held_out_documents(
    spark, job, label, rare
):
    scored_df = job(spark, data_dir("sf0.1")).join(
        read_table(spark, data_dir("sf0.1"), "labels"), "doc_id"
    )
    predicted, actual = (
        np.array(to_tuples(scored_df.filter("held_out").select("predicted", label))).T
        == rare
    )
    assert actual[predicted].mean() > 0.95 and predicted[actual].mean() > 0.9


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(queries.toxicity_scores, 2, 4), (queries.quality_scores, 0, 5)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path_factory, job, fold, folds
):
    documents = [
        (doc_id, make_toxic_text(20, doc_id) if doc_id % 2 else make_text(20, doc_id))
        for doc_id in range(60)
    ]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in range(60)
    ]

    def compute_scores(flip_held_out: bool) -> list[tuple]:
        labels = [
            (doc_id, *[doc_id % 2 ^ (flip_held_out and held_out[doc_id])] * 2)
            for doc_id in range(60)
        ]
        return sorted(
            to_tuples(
                job(
                    spark,
                    write_corpus(tmp_path_factory.mktemp("corpus"), documents, labels),
                )
            )
        )

    baseline = compute_scores(False)
    assert baseline == compute_scores(True) and [row[1] for row in baseline] == held_out


def test_character_ngrams_detect_unseen_misspellings(frame):
    model = toxicity.fit(
        make_sample(
            [make_text(60, n) for n in range(200)],
            [make_toxic_text(60, 200 + n) for n in range(50)],
        )
    )
    rows = [
        (1, make_toxic_text(60, 999, ("numbskul", "Blokhead!", "nincompo0p"))),
        (2, make_text(60, 999)),
    ]
    assert sorted(
        to_tuples(
            toxicity.score(frame(TEXT_SCHEMA, rows), model).select(
                "doc_id", "predicted"
            )
        )
    ) == [(1, 1), (2, 0)]


def test_score_matches_softmax_of_mean_subword_embedding(frame):
    model = toxicity.fit(
        make_sample(
            [make_text(9, n) for n in range(20)],
            [make_toxic_text(9, n) for n in range(20)],
        ),
        steps=3,
    )
    text = f"{make_text(30, 5)} blockhead ka ka"
    embeddings = dict(zip(model.buckets, model.vectors))
    buckets, _ = toxicity._hash_subwords(pa.array(text.split()))
    mean_embedding = sum(embeddings.get(bucket, 0) for bucket in buckets) / len(buckets)
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    assert toxicity.score(
        frame(TEXT_SCHEMA, [(1, text)]), model
    ).first().score == pytest.approx(exp_logits[1] / exp_logits.sum(), 1e-4)


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(3)
    bucket_sets = [np.unique(rng.integers(0, 12, 5)) for _ in range(40)]
    labels = np.array(
        [
            int((buckets < 6).mean() + rng.normal(0, 0.2) > 0.5)
            for buckets in bucket_sets
        ]
    )
    ratios, weights, bias = quality_classifier._fit_svm(
        bucket_sets, labels, cost=1.0, tolerance=1e-7
    )
    scaled = np.array(
        [np.isin(np.arange(12), buckets) * ratios[:12] for buckets in bucket_sets]
    )
    features = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(40)]
    )

    def compute_loss(coefs: np.ndarray) -> float:
        return (
            coefs @ coefs / 2
            + np.maximum(0, 1 - (2 * labels - 1) * (features @ coefs)).sum()
        )

    fitted = np.append(weights[:12], bias)
    assert all(
        compute_loss(fitted) < compute_loss(fitted + noise) + 1e-5
        for noise in rng.normal(0, 0.01, (500, 13))
    )


@CLASSIFIERS
def test_score_handles_edge_case_rows_and_column_name_collisions(frame, classifier):
    model = classifier.fit(
        make_sample([make_symbol_heavy_text(9, 1), ""], [make_text(9, 2), "...", "x"])
    )
    docs_df = frame(f"{TEXT_SCHEMA}, score string, a.b int", EDGE_CASE_ROWS)
    scored_df = classifier.score(docs_df, model)
    rows = to_tuples(scored_df)
    assert scored_df.columns == [*docs_df.columns, "predicted"]
    assert to_multiset(row[:2] for row in rows) == to_multiset(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, _, predicted in rows
    )
    assert len({score for _, text, score, *_ in rows if not (text or "").strip()}) == 1
    assert to_tuples(classifier.score(docs_df.limit(0), model)) == []


@CLASSIFIERS
def test_single_class_sample_predicts_that_class_and_empty_sample_rejects_nothing(
    frame, classifier
):
    passing_label = int(classifier is quality_classifier)
    for negatives, positives, expected in (
        (["a"], [], 0),
        ([], ["a"], 1),
        ([], [], passing_label),
        ([""], [""], 1),
    ):
        scored_df = classifier.score(
            frame(TEXT_SCHEMA, [(1, "b")]),
            classifier.fit(make_sample(negatives, positives)),
        )
        assert scored_df.first().predicted == expected


@CLASSIFIERS
def test_model_save_and_load_preserves_scores(frame, tmp_path, classifier):
    docs_df = frame(TEXT_SCHEMA, EDGE_CASE_ROWS[:9])
    model = classifier.fit(make_sample(["a a b", "one"], ["two words", "three"]))
    save_model(docs_df.sparkSession, model, str(tmp_path / "model"))
    loaded_model = load_model(
        docs_df.sparkSession, type(model), str(tmp_path / "model")
    )
    assert to_multiset(classifier.score(docs_df, loaded_model)) == to_multiset(
        classifier.score(docs_df, model)
    )


def test_sample_respects_limits_and_weights_restore_class_proportions(frame):
    docs_df = frame(
        TEXT_SCHEMA,
        [
            *((doc_id, "x" * 10) for doc_id in range(100)),
            (None, "y"),
            (0, None),
            (0, None),
        ],
    )
    labels = [
        *((doc_id, int(doc_id < 10)) for doc_id in range(100)),
        (0, 0),
        (1, None),
        (None, 1),
        (500, 1),
    ]
    for limits, class_size in (
        ({"rows_per_class": 5}, 5),
        ({"bytes_per_class": 35}, 3),
    ):
        sample = draw_sample(docs_df, frame(LABEL_SCHEMA, labels), "quality", **limits)
        assert list(np.bincount(sample.labels)) == [class_size, class_size]
        assert sample.weights @ sample.labels == pytest.approx(0.1)
