"""Split CSV lines into cells and parse them with strict type validation.

Spark's CSV reader is too permissive for warehouse loads: it accepts "1e3" as a decimal and "+7" as an
integer, skips blank lines, and doesn't report which cell failed or why.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeflow.model import Field

BYTE_ORDER_MARK = "\ufeff"

# Accepted formats for integers, decimals and dates (years 0001 to 9999).
_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Suffixes that typical exports append to dates and integers, and a type that holds their decimals without rounding.
_TIME_OF_DAY_PATTERN = r"[ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"
_ZERO_FRACTION_PATTERN = r"\.0*"
_HIGH_PRECISION_DECIMAL = "decimal(38,24)"

# A cell is either quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent backtracking and stack overflows on long lines.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Matches lines where quotes only enclose whole, comma-free cells, so every comma is a delimiter.
_NO_QUOTED_COMMA_PATTERN = r'\A[^"]*+(?:(?<![^,])"(?:[^",]++|"")*+"(?![^,])[^"]*+)*+\z'


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def split_plain(line: Column) -> Column:
    """Split a line on commas, treating quotes as ordinary characters."""
    return F.split(line, ",", -1)


def split_quoted(line: Column) -> Column:
    """Split a line of optionally quoted cells, preserving the quotes. Return null if the quoting is malformed."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(
        ~line.contains('"') | line.rlike(_NO_QUOTED_COMMA_PATTERN), split_plain(line)
    ).when(line.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"), quoted_cells)


def unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def widen_decimal_field(field: Field) -> Field:
    return (
        replace(field, type=_HIGH_PRECISION_DECIMAL)
        if field.type.startswith("decimal")
        else field
    )


def parse_cell(cell: Column, field: Field, tolerant: bool = False) -> Column:
    """Cast a cell to the field's type, returning null if it is empty, malformed or out of range.

    Decimals are rounded half away from zero to the type's scale. If `tolerant`, a time of day on a
    date or a zero fraction on an integer is accepted and dropped.
    """
    if field.type == "string":
        return F.when(cell != "", cell)
    normalized = _strip_tolerated_suffix(cell, field) if tolerant else cell
    return F.when(
        cell.rlike(_build_format_pattern(field, tolerant)),
        normalized.try_cast(field.type),
    )


def get_cell_error(
    cell: Column,
    parsed: Column,
    field: Field,
    check_limit: bool,
    tolerant: bool = False,
) -> Column:
    """Return the error for `cell` given its `parsed` value: malformed, out_of_range, too_long, or null if valid."""
    if field.type == "string":
        too_long = (
            F.length(cell) > field.limit
            if check_limit and field.limit
            else F.lit(False)
        )
        return F.when(too_long, "too_long")
    failed = parsed.isNull() & (cell != "")
    if field.type == "date":
        return F.when(failed, "malformed")
    return F.when(
        failed,
        F.when(
            cell.rlike(_build_format_pattern(field, tolerant)), "out_of_range"
        ).otherwise("malformed"),
    )


def _build_format_pattern(field: Field, tolerant: bool) -> str:
    if field.type.startswith("decimal"):
        return rf"\A{_DECIMAL_PATTERN}\z"
    pattern, suffix = (
        (_DATE_PATTERN, _TIME_OF_DAY_PATTERN)
        if field.type == "date"
        else (_INTEGER_PATTERN, _ZERO_FRACTION_PATTERN)
    )
    return rf"\A{pattern}(?:{suffix})?\z" if tolerant else rf"\A{pattern}\z"


def _strip_tolerated_suffix(cell: Column, field: Field) -> Column:
    """Strip the time of day from a well-formed date, or the zero fraction from a well-formed integer."""
    if field.type.startswith("decimal"):
        return cell
    return (
        F.substring(cell, 1, len("yyyy-MM-dd"))
        if field.type == "date"
        else F.substring_index(cell, ".", 1)
    )
