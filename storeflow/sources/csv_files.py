"""Read incoming CSV files as numbered raw lines: file_name, line_no and line.

Preserving the raw text and its position lets a load audit every line and report which ones it rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from storeflow.toolkit import folders
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch

ARCHIVE_SCHEMA = "file_name string, line_no int, feed string, line string"


def read_lines(
    spark: SparkSession, path: str, base_dir: str, scratch: Scratch
) -> DataFrame:
    """Read the file or directory at `path` as numbered lines, with file names relative to `base_dir`."""
    return with_line_numbers(scan_lines(spark, spark.read, path, base_dir), scratch)


def scan_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    base_dir: str,
) -> DataFrame:
    """Read raw lines as a batch or a stream, adding each line's file name and input split offset."""
    text_df = (
        reader.schema("line string")
        .options(lineSep="\n", recursiveFileLookup=True)
        .format("text")
        .load(path)
    )
    return _with_file_metadata(spark, text_df, F.col("line"), base_dir)


def scan_records(spark: SparkSession, path: str, base_dir: str) -> DataFrame:
    """Read raw CSV records like `scan_lines`, but allow newlines inside quoted fields and skip blank lines.

    Quote state can only be tracked from the start of a file, so each file is read as a single split.
    """
    # With a single-column schema, Spark marks every multi-field record as corrupt and preserves its raw text.
    csv_options = {
        "multiLine": True,
        "escape": '"',
        "lineSep": "\n",
        "columnNameOfCorruptRecord": "record",
    }
    reader = spark.read.schema("only_cell string, record string").options(
        **csv_options, recursiveFileLookup=True
    )
    return _with_file_metadata(
        spark, reader.csv(path), F.coalesce("record", "only_cell", F.lit("")), base_dir
    )


def extract_headers(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each file's `file_name` and header `line`, which is null unless it contains all `column_names`.

    Spark uses a sort-based aggregate to select a string, so each file's non-matching lines are first
    collapsed into one row.
    """
    first_splits = with_sequence_numbers(df.filter(F.col("split") == 0))
    candidate = F.when(
        reduce(and_, map(F.col("line").contains, column_names)), F.col("line")
    )
    candidates = first_splits.groupBy("file_name", candidate.alias("line")).agg(
        F.min("serial").alias("serial")
    )
    return candidates.groupBy("file_name").agg(F.min_by("line", "serial").alias("line"))


def with_sequence_numbers(df: DataFrame) -> DataFrame:
    """Add a `serial` column, if missing, that increments by 1 within a split. Must be called before any shuffle."""
    return (
        df
        if "serial" in df.columns
        else df.withColumn("serial", F.monotonically_increasing_id())
    )


def with_line_numbers(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add 1-based line numbers per file without shuffling a whole file into one partition.

    A task reads its split in order, so a line's number is its position in the split plus the line counts
    of the file's preceding splits. The lines may already be parsed; additional columns are preserved.
    """
    lines = scratch.keep(with_sequence_numbers(df))
    splits = lines.groupBy("file_name", "split").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offset = cumulative_count - F.col("size") - F.col("first") + 1
    offsets = scratch.measured(
        splits.select("file_name", "split", offset.alias("shift"))
    )
    data_columns = [
        name for name in lines.columns if name not in ("file_name", "split", "serial")
    ]
    return join_dimension(
        lines, offsets, ["file_name", "split"], "inner", spread_by=["serial"]
    ).select(
        "file_name",
        (F.col("serial") + F.col("shift")).cast("int").alias("line_no"),
        *data_columns,
    )


def _with_file_metadata(
    spark: SparkSession, df: DataFrame, line: Column, base_dir: str
) -> DataFrame:
    # File paths are percent-encoded. Escape plus signs so that url_decode doesn't turn them into spaces.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    prefix = folders.join(folders.qualify_path(spark, base_dir), "")
    return df.select(
        F.substr(path, F.lit(len(prefix) + 1)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
    )
