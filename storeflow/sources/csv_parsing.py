"""Parse raw CSV lines (file_name, line_no, line) into typed rows, by position or by column name.

Each parser returns one row per data line, with its lineage columns and the table's typed columns. Rejected
lines also have a `reason`, the failing `column_name` and the raw `line`. Freshly scanned lines have no line
numbers yet, so their header is parsed like any other line and the caller must drop it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions import cells
from storeflow.model import Table
from storeflow.sources import csv_files
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch

LINEAGE_COLUMNS = ["file_name", "line_no"]


def parse_by_position(lines: DataFrame, table: Table) -> DataFrame:
    """Parse lines for the bulk load: skip the header, split on every comma and enforce string length limits.

    The rejection reason is cell_count, or malformed, out_of_range or too_long for the leftmost invalid cell.
    """
    split_df = _data_lines(lines).withColumn("cells", cells.split_plain(_line_text()))
    line_error = F.when(F.size("cells") != len(table.fields), "cell_count")
    return _cast_and_validate(
        split_df, table, F.col("cells"), line_error, check_limits=True
    )


def parse_by_header(
    lines: DataFrame, table: Table, scratch: Scratch, tolerant: bool = False
) -> DataFrame:
    """Parse lines using each file's header, allowing quoted cells, extra columns and any column order.

    The rejection reason is bad_header (for every line of a file whose header doesn't name each column exactly
    once), stray_quote, cell_count, or malformed or out_of_range for the first invalid column.
    If `tolerant`, dates may include a time, integers may have a zero fraction, and decimals keep their scale.
    """
    headers = scratch.measured(_parse_valid_headers(lines, table))
    data_lines = _data_lines(lines)
    joined_df = join_dimension(
        data_lines, headers, "file_name", spread_by=_lineage_columns(data_lines)
    )
    split_df = joined_df.withColumn("cells", cells.split_quoted(_line_text()))
    line_error = (
        F.when(F.col("width").isNull(), "bad_header")
        .when(F.col("cells").isNull(), "stray_quote")
        .when(F.size("cells") != F.col("width"), "cell_count")
    )
    # `transform` breaks whole-stage codegen, which keeps splitting and casting in separate generated methods.
    # A single method could exceed 8,000 bytes, above which the JVM skips JIT compilation.
    selected_cells = F.transform(
        "places", lambda position: cells.unquote(F.get("cells", position))
    )
    if tolerant:
        table = replace(
            table, fields=tuple(map(cells.widen_decimal_field, table.fields))
        )
    return _cast_and_validate(
        split_df,
        table,
        selected_cells,
        line_error,
        check_limits=False,
        tolerant=tolerant,
    )


def accepted(parsed_df: DataFrame, table: Table) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).select(
        *LINEAGE_COLUMNS, *table.columns
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *LINEAGE_COLUMNS, "reason", "column_name", "line"
    )


def validate_headers(lines: DataFrame, table: Table) -> DataFrame:
    """Check each file's header against the table's columns and count its data lines.

    The status is no_header, ok, missing_columns, extra_columns or reordered. A positional load
    silently accepts a reordered file if the swapped columns have the same type.
    """
    expected_names = F.lit(table.columns)
    header_names = cells.split_plain(cells.strip_byte_order_mark(_line_text()))
    severity = (
        F.when(header_names == expected_names, 0)
        .when(F.size(F.array_except(expected_names, header_names)) > 0, 1)
        .when(F.size(header_names) > len(table.columns), 2)
        .otherwise(3)
    )
    is_header = F.col("line_no") == 1
    file_stats = lines.groupBy("file_name").agg(
        F.count_if(~is_header).alias("data_lines"),
        F.max(F.when(is_header, severity)).alias("severity"),
    )
    status = F.get(
        F.lit(["ok", "missing_columns", "extra_columns", "reordered"]),
        F.col("severity"),
    )
    return file_stats.select(
        "file_name",
        F.lit(table.feed).alias("feed"),
        "data_lines",
        F.coalesce(status, F.lit("no_header")).alias("status"),
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("line_no") != 1)
        if "line_no" in lines.columns
        else csv_files.with_sequence_numbers(lines)
    )


def _lineage_columns(lines: DataFrame) -> list[str]:
    return [
        name for name in (*LINEAGE_COLUMNS, "split", "serial") if name in lines.columns
    ]


def _line_text() -> Column:
    return cells.strip_carriage_return(F.col("line"))


def _parse_valid_headers(lines: DataFrame, table: Table) -> DataFrame:
    """Return each valid header's column count (`width`) and the positions of the table's columns (`places`)."""
    has_line_no = "line_no" in lines.columns
    header_lines = (
        lines.filter(F.col("line_no") == 1)
        if has_line_no
        else csv_files.extract_headers(lines, table.columns)
    )
    text_df = header_lines.select(
        "file_name", cells.strip_byte_order_mark(_line_text()).alias("text")
    )
    names_df = text_df.select(
        "file_name",
        F.transform(cells.split_quoted(F.col("text")), cells.unquote).alias("names"),
    )
    expected_names = F.lit(table.columns)
    is_valid = F.forall(
        expected_names,
        lambda name: F.size("names") - F.size(F.array_remove("names", name)) == 1,
    )
    positions = F.transform(
        expected_names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    return names_df.filter(is_valid).select(
        "file_name", F.size("names").alias("width"), positions.alias("places")
    )


def _cast_and_validate(
    df: DataFrame,
    table: Table,
    selected_cells: Column,
    line_error: Column,
    check_limits: bool,
    tolerant: bool = False,
) -> DataFrame:
    """Cast the array of selected cells and report the first error. Each step is evaluated once per line."""
    raw = {field: F.col(f"raw_{field.name}") for field in table.fields}
    lineage = _lineage_columns(df)
    raw_df = df.select(
        *lineage, "line", line_error.alias("line_fault"), selected_cells.alias("picked")
    ).withColumns(
        {
            f"raw_{name}": F.get("picked", index)
            for index, name in enumerate(table.columns)
        }
    )
    typed_df = raw_df.withColumns(
        {
            field.name: cells.parse_cell(raw[field], field, tolerant)
            for field in table.fields
        }
    )
    validated_df = typed_df.withColumns(
        {
            f"fault_{f.name}": cells.get_cell_error(
                raw[f], F.col(f.name), f, check_limits, tolerant
            )
            for f in table.fields
        }
    )
    reason = F.coalesce("line_fault", *(f"fault_{name}" for name in table.columns))
    column_name = F.coalesce(
        *(F.when(F.col(f"fault_{name}").isNotNull(), name) for name in table.columns)
    )
    return validated_df.select(
        *lineage,
        *table.columns,
        reason.alias("reason"),
        F.when(F.col("line_fault").isNull(), column_name).alias("column_name"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
    )
