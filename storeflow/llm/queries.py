"""The operators as jobs over a folder with `documents.parquet` and, where they learn, `labels.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import (
    bpe,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    toxicity,
)
from storeflow.llm.documents import read_table
from storeflow.llm.fingerprints import as_hex
from storeflow.llm.labelled import draw_sample, in_fold
from storeflow.toolkit.scratch import materialize

PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# (fold held out from training, number of folds)
TOXICITY_HOLDOUT = (2, 4)
QUALITY_HOLDOUT = (0, 5)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents in `data_dir`, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.fit(draw_sample(_read_texts(spark, data_dir), labels, "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scored = toxicity.score(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(*TOXICITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    docs = _read_texts(spark, data_dir)
    is_held_out = in_fold(*QUALITY_HOLDOUT)
    sample = draw_sample(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out), "quality"
    )
    scored = quality_classifier.score(docs, quality_classifier.fit(sample))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and the result of applying the base rules and per-language cutoffs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = materialize(quality_rules.measure(docs).drop("text"))
    evaluated = quality_rules.apply_rules(
        metrics,
        quality_rules.calibrate_cutoffs(metrics, read_table(spark, data_dir, "labels")),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines seen earlier in the corpus, reporting each document's remaining text and lines removed."""
    return line_dedup.remove_repeated_chunks(_read_texts(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicates.find_duplicate_groups(
        _read_texts(spark, data_dir)
    ).withColumn("fingerprint", as_hex("fingerprint"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(
        bpe.get_vocabulary_path(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    )
    return bpe.decode(bpe.encode(_read_texts(spark, data_dir), ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        # to_json is the cheapest way to format integers as a comma-separated string in Spark.
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `packing.pack_into_sequences` with the default vocabulary and tiers, and checksum each chunk's token ids."""
    ranks = bpe.read_ranks(bpe.get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir))
    placement_cols = "doc_tokens", "sequence_id", "offset", "tier", "step_id", "device"
    chunks = packing.pack_into_sequences(docs, ranks, PACKING_END_ID)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_cols,
        "ids",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document chunk in packed sequences of up to 1,024 tokens."""
    return pack_documents(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
