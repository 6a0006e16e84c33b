"""Money arithmetic that is deterministic regardless of partitioning.

Sales are summed as integer cents: integer sums are exact in any order, and twice as fast as sums of
high-precision decimals. They support totals up to 9e16 currency units.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def line_total_cents(price_col: str) -> Column:
    """Return the discounted line total in whole cents, as a double, using the unit price in `price_col`.

    Multiplication uses doubles from left to right, and the result is rounded half to even, so 0.125
    gives 12. `round` and `bround` operate on the decimal representation and differ on some sales.
    """
    undiscounted = F.col(price_col).cast("double") * F.col("quantity")
    return F.rint(undiscounted * (1 - F.col("discount_pct").cast("double")) * 100)


def to_cents(column: str) -> Column:
    """Convert a column with two decimal places to integer hundredths. Exact to 15 digits, enough for any one sale."""
    return F.rint(F.col(column).cast("double") * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def charged_cents() -> Column:
    """Return the amount charged for a sale, in cents."""
    return to_cents("gross_amount")


def sum_charged_amount() -> Column:
    """Sum the charged amounts, returning null if there are no non-null values."""
    return from_cents(F.sum(charged_cents()))


def sum_cents_as_money(cents: Column | str) -> Column:
    """Sum whole cents and convert to currency units, returning 0 if there are no values."""
    return coalesce_to_zero(from_cents(F.sum(cents)))


def sum_money(amount: Column | str) -> Column:
    """Sum subtotals exactly, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def coalesce_to_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(value: Column | str) -> Column:
    """Compute the mean as an exact sum divided by the count. `avg` would limit a decimal mean to six places."""
    return safe_divide(F.sum(value), F.count(value))


def discount_terms(integer_points: bool = True) -> dict[str, Column]:
    """Return the named per-sale terms to sum for `mean_discount`. Unlike a mean, they allow partial aggregation.

    Set `integer_points` to False for discounts with more than two decimal places, to sum them as decimals.
    """
    points = (
        to_cents("discount_pct")
        if integer_points
        else (F.col("discount_pct") * 100).cast("decimal(28,18)")
    )
    return {
        "discount_points": points,
        "discounted_rows": F.isnotnull("discount_pct").cast("int"),
    }


def mean_discount() -> Column:
    """Compute the unweighted mean discount from the summed `discount_terms`."""
    return safe_divide(F.col("discount_points"), F.col("discounted_rows") * 100)


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast exact amounts to doubles for output. Apply only after all calculations on them are done."""
    return df.withColumns({name: F.col(name).cast("double") for name in columns})
