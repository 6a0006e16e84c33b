"""Approximate aggregates from mergeable sketches, for refreshes that can't afford to shuffle or sort every id.

Each task summarizes its rows in a fixed-size sketch and only the sketches are shuffled, so the
shuffle is insensitive to data volume and skew. Sums and row counts stay exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.money import (
    charged_cents,
    exact_mean,
    from_cents,
    sum_cents_as_money,
)
from storeflow.operators import rfm, segments
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.ranking import floor_position
from storeflow.toolkit.scratch import materialize

# HyperLogLog with 2^14 registers: a standard error of 0.8%, and nearly exact for small counts.
HLL_BITS = 14
# KLL quantiles are exact up to this many values, with a rank error of about 0.1% beyond that.
KLL_SIZE = 4096
# The error in frequent-item counts is at most 3.5/4096 of the row count, under 0.1%.
TRACKED_ITEMS = 4096
# Pre-merge large sketches in this many groups, so no single task merges one from every input partition.
MERGE_GROUPS = 64


def monthly_kpis(priced_sales: DataFrame) -> DataFrame:
    """Compute monthly KPIs with approximate distinct counts of orders and customers."""
    return priced_sales.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("transaction_id", HLL_BITS)).alias(
            "orders"
        ),
        sum_cents_as_money("cents").alias("revenue"),
        exact_mean("discount_pct").alias("avg_discount"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_BITS)).alias(
            "customers"
        ),
    )


def active_customers(
    valid_sales: DataFrame, stores: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count distinct customers and sale rows over the trailing `window_days`, per store region and day with sales.

    Each sale is added to one daily sketch, and the daily sketches are unioned over the window.
    """
    regional_sales = join_dimension(
        valid_sales.dropna(subset=["customer_id"]),
        stores.select("store_id", "region"),
        "store_id",
        "inner",
    )
    daily = regional_sales.groupBy(
        "region", F.col("transaction_date").alias("date")
    ).agg(
        F.hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"),
        F.count("*").alias("sale_rows"),
    )
    trailing_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily.select(
        "region",
        "date",
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "active_customers"
        ),
        F.sum("sale_rows").over(trailing_window).alias("sale_rows"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """For each column, return every value found in at least `min_share` of the rows, and none below half that share."""
    # A value outside a merge group's top k accounts for at most `min_share` / 20 of that group's rows.
    top_k = math.ceil(20 / min_share)
    max_items_tracked = max(TRACKED_ITEMS, 2 * top_k)
    top_k_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k", F.col(name), F.lit(top_k), F.lit(max_items_tracked)
            ).alias("items"),
        )
        for name in columns
    ]
    partial_top_k = (
        df.groupBy(_merge_group())
        .agg(F.array(*top_k_exprs).alias("columns"))
        .select(F.inline("columns"))
    )
    items = partial_top_k.select("column_name", F.inline("items")).dropna()
    counts = items.groupBy("column_name", F.col("item").alias("key_value")).agg(
        F.sum("count").alias("estimated_rows")
    )
    return counts.filter(
        F.col("estimated_rows") >= 0.75 * min_share * df.agg(F.count("*")).scalar()
    )


def sale_percentiles(
    sales: DataFrame, stores: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the amount charged per sale for each known store."""
    quantile_specs = {
        "cents": (charged_cents(), [percentile / 100 for percentile in percentiles])
    }
    quantiles = _estimate_quantiles(
        sales.dropna(subset=["gross_amount"]), quantile_specs, by=["store_id"]
    )
    percentile_columns = [
        (F.col("cents")[index] / 100).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return quantiles.join(stores, "store_id", "left_semi").select(
        "store_id", F.col("rows").alias("sale_rows"), *percentile_columns
    )


def customer_segments(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Assign spend segments using approximate thresholds, included on every row as p33 and p66."""
    spend = materialize(
        segments.spend_by_customer(sales).join(customers, "customer_id", "left_semi")
    )
    ranks = [segments.MEDIUM_PERCENTILE / 100, segments.HIGH_PERCENTILE / 100]
    # Collect once: a retry could give a different estimate and put customers with equal spend in different segments.
    thresholds = _estimate_quantiles(
        spend, {"cents": (F.col("total_spend") * 100, ranks)}
    ).first().cents or [None, None]
    medium, high = (from_cents(F.lit(threshold)) for threshold in thresholds)
    return spend.withColumns(
        {"p33": medium, "p66": high, "segment": segments.assign_segment(medium, high)}
    )


def rfm_scores(measures: DataFrame) -> DataFrame:
    """Compute RFM scores from approximate cut points, using two scans of the customers instead of a sort.

    A sketch holds scalars, but frequency is binned by (frequency, customer_id). So exact counts locate
    the frequency at each cut point, and a sketch of that frequency's customer ids gives the tiebreaker.
    """
    frequency_cuts = _compute_frequency_cut_ranks(measures)
    if not frequency_cuts:
        return rfm.with_rfm_scores(measures, dict.fromkeys(rfm.MEASURES, []))
    ranks = [cut.rank for cut in frequency_cuts]
    quantile_specs = {name: (F.col(name), ranks) for name in ("recency", "cents")}
    for index, frequency_cut in enumerate(frequency_cuts):
        tied_ids = F.when(
            F.col("frequency") == frequency_cut.frequency, F.col("customer_id")
        )
        quantile_specs[f"holder_{index}"] = (
            tied_ids,
            [frequency_cut.rank_among_equals],
        )
    recency_cuts, monetary_cuts, *tiebreakers = (
        _estimate_quantiles(measures, quantile_specs).select(*quantile_specs).first()
    )
    no_tiebreaker = F.lit(None)
    cuts = {
        "recency": [(F.lit(cut), no_tiebreaker) for cut in recency_cuts],
        "frequency": [
            (F.lit(cut.frequency), F.lit(tiebreaker[0]))
            for cut, tiebreaker in zip(frequency_cuts, tiebreakers)
        ],
        "monetary": [(F.lit(cut), no_tiebreaker) for cut in monetary_cuts],
    }
    return rfm.with_rfm_scores(measures, cuts)


def _compute_frequency_cut_ranks(measures: DataFrame) -> list:
    """Return each cut point's frequency, overall rank from 0 to 1, and rank among customers with that frequency.

    N sales produce at most sqrt(2N) distinct frequencies, so their counts fit in an unpartitioned window.
    """
    frequency_window = Window.orderBy("frequency")
    counts = (
        measures.groupBy("frequency")
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(frequency_window) - F.col("count"),
                "size": F.sum("count").over(
                    frequency_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )
    positions = F.array(
        *(floor_position(F.col("size"), cut, rfm.BINS) for cut in range(1, rfm.BINS))
    )
    offset = F.col("position") - F.col("before")
    cut_rows = counts.withColumn("position", F.explode(positions)).filter(
        (offset >= 0) & (offset < F.col("count"))
    )
    return cut_rows.select(
        "frequency",
        ((F.col("position") + 0.5) / F.col("size")).alias("rank"),
        ((offset + 0.5) / F.col("count")).alias("rank_among_equals"),
    ).collect()


def _estimate_quantiles(
    df: DataFrame,
    quantile_specs: Mapping[str, tuple[Column, list[float]]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's row count, as `rows`, and its approximate quantiles.

    `quantile_specs` maps each output name to an integer-valued column and the ranks to estimate.
    Each result is an array, or null if all input values are null.
    """

    def merge_and_get_quantiles(name: str, ranks: list[float]) -> Column:
        sketch = F.kll_merge_agg_bigint(name, KLL_SIZE)
        return F.when(
            F.kll_sketch_get_n_bigint(sketch) > 0,
            F.kll_sketch_get_quantile_bigint(sketch, F.lit(ranks)),
        )

    sketches = df.groupBy(*by, _merge_group()).agg(
        F.count("*").alias("rows"),
        *(
            F.kll_sketch_agg_bigint(value.cast("bigint"), KLL_SIZE).alias(name)
            for name, (value, _) in quantile_specs.items()
        ),
    )
    quantiles = [
        merge_and_get_quantiles(name, ranks).alias(name)
        for name, (_, ranks) in quantile_specs.items()
    ]
    return sketches.groupBy(*by).agg(F.sum("rows").alias("rows"), *quantiles)


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
