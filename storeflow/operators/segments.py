"""High, Medium and Low spend segments, split at the 33rd and 66th percentiles of charged spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.errors import InvalidInputError
from storeflow.functions.dates import month_from_index, month_index
from storeflow.functions.money import (
    MONEY_TYPE,
    charged_cents,
    sum_charged_amount,
    coalesce_to_zero,
    sum_money,
    sum_cents_as_money,
)
from storeflow.operators.cleaning import filter_dated_valid_sales
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.ranking import ceil_position, select_rows_at_positions
from storeflow.toolkit.scratch import materialize

MEDIUM_PERCENTILE = 33
HIGH_PERCENTILE = 66


def customer_segments(
    sales: DataFrame,
    customers: DataFrame,
    medium: int = MEDIUM_PERCENTILE,
    high: int = HIGH_PERCENTILE,
) -> DataFrame:
    """Return the total spend and segment of each known customer with sales, ordered by spend descending."""
    if not 0 <= medium <= high <= 100:
        raise InvalidInputError(
            f"The percentiles must rise within 0 to 100, unlike {medium} and {high}"
        )
    spend = materialize(
        customers.select("customer_id", "customer_name").join(
            spend_by_customer(sales), "customer_id"
        )
    )
    segmented = spend.withColumn(
        "segment", assign_segment(*_global_thresholds(spend, medium, high))
    )
    return segmented.orderBy(F.desc("total_spend"), "customer_id")


def segment_profile(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customer count and spend by stored account type and spend segment ('None' if no sales)."""
    accounts = customers.select("customer_id", F.col("segment").alias("stored_segment"))
    spend = materialize(
        accounts.join(
            spend_by_customer(sales).withColumn("bought", F.lit(True)),
            "customer_id",
            "left",
        )
    )
    thresholds = _global_thresholds(spend, MEDIUM_PERCENTILE, HIGH_PERCENTILE)
    spend_segment = F.when(F.col("bought"), assign_segment(*thresholds)).otherwise(
        "None"
    )
    return spend.groupBy("stored_segment", spend_segment.alias("spend_segment")).agg(
        F.count("*").alias("customers"),
        coalesce_to_zero(sum_money("total_spend")).alias("total_spend"),
    )


def segment_migration(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count known customers by year-over-year segment transition, for each year after the first."""
    dated_sales = sales.filter(F.col("transaction_date").isNotNull()).withColumn(
        "year", F.year("transaction_date")
    )
    spend = materialize(
        spend_by_customer(dated_sales, "year").join(
            customers, "customer_id", "left_semi"
        )
    )
    thresholds = materialize(
        _percentile_thresholds(spend, MEDIUM_PERCENTILE, HIGH_PERCENTILE, by=["year"])
    )
    with_thresholds = join_dimension(
        spend, thresholds, "year", spread_by=["customer_id"]
    )
    segmented = with_thresholds.withColumn(
        "segment", assign_segment(F.col("medium"), F.col("high"))
    )

    # Emit each row twice: as this year's to_segment and as next year's from_segment.
    is_from_segment = F.explode(F.array(F.lit(False), F.lit(True))).alias("starts")
    transitions = (
        segmented.select("customer_id", "year", "segment", is_from_segment)
        .groupBy(
            "customer_id", (F.col("year") + F.col("starts").cast("int")).alias("year")
        )
        .agg(
            F.coalesce(
                F.max(F.when(F.col("starts"), F.col("segment"))), F.lit("None")
            ).alias("from_segment"),
            F.coalesce(
                F.max(F.when(~F.col("starts"), F.col("segment"))), F.lit("None")
            ).alias("to_segment"),
        )
    )
    first_year = spend.agg(F.min("year")).scalar()
    last_year = spend.agg(F.max("year")).scalar()
    counts = transitions.groupBy("year", "from_segment", "to_segment").agg(
        F.count("*").alias("customers")
    )
    return counts.filter((F.col("year") > first_year) & (F.col("year") <= last_year))


def cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and charged revenue by signup month and months since signup."""
    cohorts = customers.select(
        "customer_id", month_index("signup_date").alias("cohort")
    ).dropna()
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    # Pre-aggregate by customer and month so hot keys such as the house account don't skew the join.
    monthly_spend = (
        filter_dated_valid_sales(sales)
        .groupBy("customer_id", month_index("transaction_date").alias("month"))
        .agg(F.sum(charged_cents()).alias("cents"))
    )
    activity = (
        monthly_spend.join(cohorts, "customer_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            sum_cents_as_money("cents").alias("revenue"),
        )
    )
    return activity.join(cohort_sizes, "cohort").select(
        month_from_index(F.col("cohort")).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def spend_by_customer(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum charged amounts into `total_spend` per customer_id; null if all amounts are null."""
    return sales.groupBy("customer_id", *extra_keys).agg(
        sum_charged_amount().alias("total_spend")
    )


def assign_segment(medium: Column, high: Column) -> Column:
    """Map `total_spend` to a segment using inclusive Medium and High thresholds. Null spend is Low."""
    spend = F.col("total_spend")
    return (
        F.when(spend >= high, "High").when(spend >= medium, "Medium").otherwise("Low")
    )


def _percentile_thresholds(
    spend: DataFrame, medium: int, high: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the lowest spend at or above each linearly interpolated percentile, per group.

    No spend lies between two adjacent sorted values, so comparing against a percentile between them is
    equivalent to comparing against the upper value. The thresholds are therefore exact without interpolation.
    """
    threshold_rows = select_rows_at_positions(
        spend.select(*by, "total_spend", "customer_id").filter(
            F.col("total_spend").isNotNull()
        ),
        ["total_spend", "customer_id"],
        lambda size: [
            ceil_position(size, percentile, 100) for percentile in (medium, high)
        ],
        by,
    )
    threshold_aggs = [
        F.max(F.when(F.col("pick") == index, F.col("total_spend"))) for index in (0, 1)
    ]
    return threshold_rows.groupBy(*by).agg(
        threshold_aggs[0].alias("medium"), threshold_aggs[1].alias("high")
    )


def _global_thresholds(spend: DataFrame, medium: int, high: int) -> list[Column]:
    return [
        F.lit(threshold).cast(MONEY_TYPE)
        for threshold in _percentile_thresholds(spend, medium, high).first()
    ]
