"""Read corpus tables and join operator results back to their documents.

Operators work on hashes and positions, which are much smaller than the texts. During joins, a
document's original columns are nested in a `row` struct to avoid name collisions with intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.toolkit import folders
from storeflow.toolkit.bit_filter import FILTER_BITS, flag_possible_matches
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))


def document_key() -> Column:
    """Build the `document` key, whose text hash disambiguates null or duplicate ids. It sorts by id, nulls last."""
    fields = (
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("document")


def wrap_in_struct(rows: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and select `columns` alongside it."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unwrap_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct, adding `columns` or overwriting fields of the same name."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def join_to_documents(
    docs: DataFrame,
    results: DataFrame,
    keys_like: DataFrame,
    how: str = "left",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Apply `wrap_in_struct` to `docs`, then left or inner join `results`, which has at most one row per `document`.

    The keys of `results` are summarized in a fixed-size bit filter. Documents it rejects have no match
    and skip the shuffle; if there are more results than bits, all documents are joined. The shuffle hash
    join builds on `results`, which is much smaller than the texts, so the texts are never sorted or spilled.

    Skewed keys are detected in `keys_like`, a narrow table with the same `document` distribution as `docs`.
    The output stays readable for the lifetime of `scratch`, or of a new `Scratch` if none is given.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    wrapped_docs, results = wrap_in_struct(docs, document_key()), scratch.keep(results)

    def join_results(df: DataFrame) -> DataFrame:
        return join_dimension(
            df, results.hint("shuffle_hash"), "document", how, keys_like=keys_like
        )

    if results.count() > FILTER_BITS:
        return join_results(wrapped_docs)
    flagged = flag_possible_matches(wrapped_docs, results, "document", "hit", scratch)
    candidates, unmatched = (
        flagged.filter(condition).drop("hit") for condition in ("hit", "NOT hit")
    )
    return (
        join_results(candidates)
        if how == "inner"
        else join_results(candidates).unionByName(unmatched, allowMissingColumns=True)
    )
