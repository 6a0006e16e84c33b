"""Shared utilities for supervised operators: sampling, held-out folds, model persistence and scoring."""

from __future__ import annotations

import io
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.llm.batches import sanitize_text
from storeflow.llm.documents import wrap_in_struct, unwrap_struct
from storeflow.toolkit.bit_filter import flag_possible_matches
from storeflow.toolkit.frames import union_by_name
from storeflow.toolkit.scratch import Scratch

ROWS_PER_CLASS = 2000
BYTES_PER_CLASS = 8 << 20
THRESHOLD = 0.3

_SAMPLING_HASH_RANGE = 1 << 62

Model = TypeVar("Model", bound=tuple)


class TrainingSample(NamedTuple):
    """Full texts and their labels. The `weights` sum to 1 and restore the original class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` is in `labels`, plus a few bit filter false positives, without shuffling text."""
    ids = labels.select(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType))
    flagged = flag_possible_matches(
        wrap_in_struct(docs, F.col("doc_id")),
        ids,
        "doc_id",
        "hit",
        Scratch(docs.sparkSession),
    )
    return unwrap_struct(flagged.filter("hit"))


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int = ROWS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
) -> TrainingSample:
    """Draw a stratified sample of up to `rows_per_class` documents and `bytes_per_class` of text per label (0 or 1).

    Documents are sampled by a hash of their id, so the result doesn't depend on partitioning. Other
    labels and null ids are ignored. If an id has several labels or texts, the maximum is used.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE))
    )
    class_counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        # Prefilter by hash so that each task doesn't send its own full list of candidates.
        fraction = min(1.0, (2 * rows_per_class + 100) / max(class_counts[label], 1))
        candidates = valid_labels.filter(
            (F.col("label") == label)
            & (F.col("draw") <= int(fraction * _SAMPLING_HASH_RANGE))
        )
        return candidates.orderBy("draw").limit(rows_per_class)

    sampled = docs.select("doc_id", "text").join(
        F.broadcast(union_by_name(map(sample_class, class_counts))), "doc_id"
    )
    texts = sampled.groupBy("label", "draw").agg(F.max(sanitize_text()).alias("text"))
    text_bytes = F.octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy("draw")
    )
    within_budget = (
        texts.filter(text_bytes <= bytes_per_class)
        .withColumn("fits", cumulative_bytes <= bytes_per_class)
        .filter("fits")
    )
    table = within_budget.toArrow().sort_by("draw")
    classes = table["label"].to_numpy().astype(np.int64)
    weights = (
        np.array([class_counts[0], class_counts[1]])[classes]
        / np.bincount(classes)[classes]
    )
    return TrainingSample(
        table["text"].combine_chunks(), classes, weights / max(weights.sum(), 1)
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a fitted model as Parquet, one row per array, to a new directory on any file system Spark can access."""
    buffers = [io.BytesIO() for _ in model]
    for buffer, values in zip(buffers, model):
        np.save(buffer, values)
    arrays = pa.table(
        {"name": model._fields, "array": [buffer.getvalue() for buffer in buffers]}
    )
    spark.createDataFrame(arrays).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    return model_class(
        **{
            name: np.load(io.BytesIO(array))
            for name, array in spark.read.parquet(path).collect()
        }
    )


def with_scores(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add `score` and `predicted`, which is 1 if the score is at least `threshold` and 0 otherwise."""
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
