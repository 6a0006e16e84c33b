"""Ingest and validate the raw CSV feeds.

Each feed is stored in the input directory as `<feed>.csv`, as a `<feed>/` directory of files, or as one
row per line in the `csv_lines.parquet` archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.model import CUSTOMERS, SALES, TABLES, Table
from storeflow.session import map_concurrently
from storeflow.sources import csv_parsing
from storeflow.sources.inputs import Inputs
from storeflow.sources.outputs import Outputs
from storeflow.toolkit.frames import union_by_name
from storeflow.toolkit.scratch import Scratch


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against its feed's schema, a check that positional loads skip.

    Returns one row per file. The status is ok, no_header, missing_columns, extra_columns or reordered.
    """
    inputs = Inputs(spark, data_dir)
    scratch = Scratch(spark)
    return union_by_name(
        csv_parsing.validate_headers(inputs.lines(table, scratch), table)
        for table in TABLES
    )


def csv_load_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales files by column position into a typed table, and quarantine invalid lines.

    The header is ignored, quotes are treated as literal text and empty fields become null. Each row keeps its
    source file and line number. Primary and foreign key checks are left to the warehouse load.
    """
    outputs = Outputs(spark, output_dir)
    with Scratch(spark) as scratch:
        return outputs.parquet(
            "typed_transactions",
            Inputs(spark, data_dir, outputs).csv(SALES, "position", scratch),
        )


def csv_read_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the customer files by column name, and quarantine files and lines that fail to parse.

    Any column order, extra columns and quoted fields are allowed. Each row keeps its source file and
    line number. String length limits and keys are not validated.
    """
    return Inputs(spark, data_dir, Outputs(spark, output_dir)).csv(CUSTOMERS, "name")


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report why a positional load rejects each invalid line in the five feeds.

    The reason is cell_count, or else malformed, out_of_range or too_long for the leftmost failing
    column. The quarantine output also includes the raw text.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)

    def quarantine_rejects(table: Table) -> DataFrame:
        with Scratch(spark) as scratch:
            parsed = scratch.keep(
                csv_parsing.parse_by_position(inputs.lines(table, scratch), table)
            )
            rejected_lines = csv_parsing.rejected(parsed).withColumn(
                "feed", F.lit(table.feed)
            )
            return outputs.quarantine(f"{table.feed}_lines", rejected_lines)

    return union_by_name(map_concurrently(spark, quarantine_rejects, TABLES)).select(
        *csv_parsing.LINEAGE_COLUMNS, "feed", "reason", "column_name"
    )
