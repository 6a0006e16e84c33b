"""Build packed training sequences from raw documents: filter, deduplicate and pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing
`documents.parquet` and `labels.parquet`. Every stage except the last preserves its input columns.
Empty input produces empty output at every stage.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import line_dedup, near_duplicates, quality_rules, queries, toxicity
from storeflow.llm.documents import wrap_in_struct, read_table, unwrap_struct
from storeflow.llm.labelled import prefilter_labelled
from storeflow.session import build_session
from storeflow.sources.outputs import Outputs
from storeflow.toolkit.scratch import Scratch, cleans_up_scratch, materialize


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`. Null text counts as empty."""
    scored = toxicity.score(
        wrap_in_struct(docs, F.col("text")), queries.train_toxicity_model(spark, sf_dir)
    )
    return unwrap_struct(scored.filter("predicted = 0"))


def filter_low_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that pass the base rules and calibrated per-language cutoffs. Drop null and empty texts."""
    wrapped_docs = wrap_in_struct(docs, *map(F.col, ("doc_id", "lang", "text")))
    labels = read_table(spark, sf_dir, "labels")
    cutoffs = quality_rules.calibrate_cutoffs(
        quality_rules.measure(prefilter_labelled(wrapped_docs, labels)), labels
    )
    return unwrap_struct(
        quality_rules.apply_rules(quality_rules.measure(wrapped_docs), cutoffs).filter(
            "kept"
        )
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, keeping every row. Update `n_chars` where the text changed."""
    deduplicated = line_dedup.remove_repeated_chunks(
        wrap_in_struct(docs, F.col("doc_id"), F.col("text"))
    )
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            F.size("removed_lines") > 0, F.length("text")
        ).otherwise(F.col("row.n_chars"))
    return unwrap_struct(deduplicated, **updates)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Duplicate rows are also dropped."""
    return near_duplicates.deduplicate_documents(
        docs, near_duplicates.SHINGLE_WORDS, near_duplicates.MAX_DISTANCE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, with their ids, into sequences of up to 1,024 tokens. Null text counts as empty."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("quality_rules", filter_low_quality_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to Parquet and reading it back.

    Each intermediate table stays in the shared directory until the next is written. The final output
    goes to packed_sequences in `output_dir` if given, or stays in the shared directory until the application ends.
    """
    *filters, (_, pack) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    scratch_spaces = [Scratch(spark) for _ in STAGES]
    for (_, stage), (source, target) in zip(filters, pairwise(scratch_spaces)):
        with source:
            docs = _run_and_persist_stage(stage, docs, sf_dir, target)
    with scratch_spaces[-1]:
        packed_df = pack(spark, docs, sf_dir)
        return (
            Outputs(spark, output_dir).parquet("packed_sequences", packed_df)
            if output_dir
            else materialize(packed_df)
        )


@cleans_up_scratch
def _run_and_persist_stage(
    stage: Callable, docs: DataFrame, sf_dir: str, target: Scratch
) -> DataFrame:
    return target.keep(stage(docs.sparkSession, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where packed_sequences is written")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus_dir, options.output_dir)
