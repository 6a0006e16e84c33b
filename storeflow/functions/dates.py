"""Calendar expressions. They operate only on dates, so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by 1 each calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` value to the first day of that month."""
    return F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))


def month_label(date: Column) -> Column:
    """Format the date as yyyy-MM."""
    return F.format_string("%04d-%02d", F.year(date), F.month(date))


def quarter_end(date: Column | str) -> Column:
    return F.last_day(F.add_months(F.trunc(date, "quarter"), 2))


def date_from_epoch_days(epoch_days: int | None) -> Column:
    """Convert days since 1970-01-01, as returned by `unix_date`, to a date literal."""
    return F.date_from_unix_date(F.lit(epoch_days).cast("int"))
