"""Charged revenue reports for the chain and its stores. Sales are used as is, without cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.dates import month_index, month_start
from storeflow.functions.money import (
    MONEY_TYPE,
    charged_cents,
    sum_charged_amount,
    discount_terms,
    from_cents,
    mean_discount,
    coalesce_to_zero,
    safe_divide,
)
from storeflow.operators.kpis import COUNTED_IDS
from storeflow.toolkit.distinct import count_distinct
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import materialize, measured

# Maps each rollup level to its grouping columns in the store dimension.
ROLLUP_LEVELS = {
    "chain": (),
    "region": ("region",),
    "state": ("region", "state"),
    "store": ("region", "state", "store_id"),
}

_ORDERS = {"orders": "transaction_id"}


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Return revenue per calendar month in ascending order. Undated sales sort first, under a null month."""
    monthly_revenue = sales.groupBy(month_start("transaction_date").alias("month")).agg(
        sum_charged_amount().alias("revenue")
    )
    return monthly_revenue.orderBy("month")


def store_kpis(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return distinct orders, revenue and mean discount per known store with sales, ordered by revenue descending."""
    sum_exprs = {"cents": charged_cents(), **discount_terms()}
    totals = count_distinct(sales, ["store_id"], _ORDERS, sum_exprs, interleaved=True)
    metrics = totals.select(
        "store_id",
        "orders",
        from_cents(F.col("cents")).alias("revenue"),
        mean_discount().alias("avg_discount"),
    )
    enriched = stores.select("store_id", "store_name", "city", "region").join(
        metrics, "store_id"
    )
    return enriched.orderBy(F.desc("revenue"), "store_id")


def monthly_store_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by store_id and month, excluding sales with a null store_id or date."""
    return (
        sales.filter(
            F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull()
        )
        .groupBy("store_id", month_start("transaction_date").alias("month"))
        .agg(coalesce_to_zero(sum_charged_amount()).alias("revenue"))
    )


def revenue_growth(sales: DataFrame) -> DataFrame:
    """Return monthly store revenue with month-over-month growth, year-over-year growth and year-to-date total."""
    store_window = Window.partitionBy("store_id").orderBy(month_index("month"))

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            store_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(
            prior_revenue > 0,
            safe_divide(F.col("revenue") - prior_revenue, prior_revenue),
        )

    ytd_revenue = F.sum("revenue").over(
        Window.partitionBy("store_id", F.year("month")).orderBy("month")
    )
    return monthly_store_revenue(sales).withColumns(
        {
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
            "year_to_date": ytd_revenue.cast(MONEY_TYPE),
        }
    )


def kpi_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up monthly orders, customers and revenue at the chain, region, state and store levels.

    Distinct counts are not additive, so each sale is counted at all four levels. Each group uses its
    minimum store_id as a surrogate key, which is far cheaper to group by than the dimension columns.
    """
    members = stores.select(
        F.col("store_id").alias("member"),
        F.inline(F.array(*map(_rollup_key, range(len(ROLLUP_LEVELS))))),
    )
    group_cols = ["depth", *ROLLUP_LEVELS["store"]]
    groups = members.groupBy(group_cols).agg(F.min("member").alias("place"))
    # Wrap the join key in a struct to make the join null-safe on region and state.
    key_lookup = groups.select(F.struct(*group_cols).alias("names"), "place")
    store_keys = stores
    level_cols = [f"{level}_place" for level in ROLLUP_LEVELS]
    for depth, level_col in enumerate(level_cols):
        store_keys = store_keys.withColumn("names", _rollup_key(depth)).join(
            key_lookup.withColumnRenamed("place", level_col), "names"
        )
    dated_sales = sales.filter(F.col("transaction_date").isNotNull()).withColumn(
        "month", month_start("transaction_date")
    )
    keyed_sales = join_dimension(
        dated_sales,
        measured(store_keys.select("store_id", *level_cols)),
        "store_id",
        "inner",
    )
    sum_exprs = {"cents": charged_cents()}
    metrics = count_distinct(
        keyed_sales,
        ["month"],
        COUNTED_IDS,
        sum_exprs,
        levels=level_cols,
        interleaved=True,
    )
    return metrics.join(groups, ["depth", "place"]).select(
        "month",
        F.get(F.lit(list(ROLLUP_LEVELS)), "depth").alias("level"),
        *ROLLUP_LEVELS["store"],
        *COUNTED_IDS,
        coalesce_to_zero(from_cents(F.col("cents"))).alias("revenue"),
    )


def payment_method_mix(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate row count, orders and revenue by known store and payment method (trimmed and lowercased)."""
    trimmed_method = F.trim("payment_method")
    normalized = sales.withColumn(
        "method",
        F.when(trimmed_method != "", F.lower(trimmed_method)).otherwise("unknown"),
    )
    sum_exprs = {"row_count": F.lit(1), "cents": charged_cents()}
    method_totals = materialize(
        count_distinct(
            normalized, ["store_id", "method"], _ORDERS, sum_exprs, interleaved=True
        )
    )
    # The method is free text with unbounded cardinality, so aggregate and join instead of using a per-store window.
    store_totals = method_totals.groupBy("store_id").agg(
        F.sum("row_count").alias("store_rows")
    )
    return join_dimension(
        method_totals,
        store_totals.join(stores, "store_id", "left_semi"),
        "store_id",
        "inner",
    ).select(
        "store_id",
        "method",
        "row_count",
        "orders",
        coalesce_to_zero(from_cents(F.col("cents"))).alias("revenue"),
        (F.col("row_count") / F.col("store_rows")).alias("row_share"),
    )


def denormalize_sales(
    sales: DataFrame, customers: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich each sale with customer, store and product attributes, which are null for unmatched keys."""
    dimensions = {
        "customer_id": customers.select(
            "customer_id",
            "customer_name",
            F.col("segment").alias("customer_segment"),
            F.col("region").alias("customer_region"),
        ),
        "store_id": stores.select(
            "store_id", "store_name", F.col("region").alias("store_region")
        ),
        "product_id": products.select("product_id", "product_name", "category"),
    }
    enriched = sales
    for join_key, dimension in dimensions.items():
        enriched = join_dimension(
            enriched, dimension, join_key, keys_like=sales, spread_by=["transaction_id"]
        )
    return enriched.select(
        "transaction_id",
        "transaction_date",
        month_start("transaction_date").alias("month"),
        *(name for dimension in dimensions.values() for name in dimension.columns),
        "quantity",
        "discount_pct",
        "gross_amount",
    )


def _rollup_key(depth: int) -> Column:
    """Build a store's grouping key for the rollup level at `depth`, with finer-grained columns set to null."""
    group_cols = list(ROLLUP_LEVELS.values())[depth]
    key_fields = [
        F.when(F.lit(name in group_cols), F.col(name)).alias(name)
        for name in ROLLUP_LEVELS["store"]
    ]
    return F.struct(F.lit(depth).alias("depth"), *key_fields)
