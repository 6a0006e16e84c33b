"""Reports on the daily inventory feed: low stock, its financial impact, and reconciliation.

Most take the output of `deduplicate_inventory`, which has one row per product and date. Per-product
windows are then bounded by the date range, regardless of how many duplicates were delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.dates import date_from_epoch_days
from storeflow.functions.money import (
    MONEY_TYPE,
    charged_cents,
    exact_mean,
    safe_divide,
    sum_cents_as_money,
)
from storeflow.model import INVENTORY
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import materialize

LOW_STOCK = 10
COVER_DAYS = 28
REORDER_DAYS = 14

_KEY = list(INVENTORY.key)
# Replaces null during comparisons; it cannot collide with any 32-bit value.
_MISSING_VALUE_SENTINEL = 1 << 40


def find_stockouts(
    inventory: DataFrame, products: DataFrame, threshold: int = LOW_STOCK
) -> DataFrame:
    """Return all rows for known products with closing stock below the threshold, newest and lowest first."""
    low_stock = inventory.filter(F.col("closing_stock") < threshold)
    enriched = join_dimension(
        low_stock, products.select("product_id", "product_name"), "product_id", "inner"
    )
    report = enriched.select("date", "product_id", "product_name", "closing_stock")
    # The partition id in the sort key spreads identical rows across tasks to avoid skew.
    return report.orderBy(
        F.desc("date"), "closing_stock", "product_id", F.spark_partition_id()
    )


def deduplicate_inventory(inventory: DataFrame) -> DataFrame:
    """Deduplicate to one row per product and date, dropping keys with conflicting rows."""
    measures = {
        name: F.coalesce(F.col(name).cast("bigint"), F.lit(_MISSING_VALUE_SENTINEL))
        for name in INVENTORY.attributes
    }
    days = (
        inventory.dropna(subset=_KEY)
        .groupBy(_KEY)
        .agg(
            *(F.min(measure).alias(name) for name, measure in measures.items()),
            F.least(
                *(F.min(measure) == F.max(measure) for measure in measures.values())
            ).alias("agreed"),
        )
    )
    nullable_measures = [
        F.when(F.col(name) != _MISSING_VALUE_SENTINEL, F.col(name).cast("int")).alias(
            name
        )
        for name in measures
    ]
    return days.filter("agreed").select(*_KEY, *nullable_measures)


def find_balance_gaps(days: DataFrame) -> DataFrame:
    """Return days whose stock doesn't reconcile, or whose opening stock differs from the previous day's closing stock."""
    opening, purchased, sold, closing = (
        F.col(name).cast("bigint") for name in INVENTORY.attributes
    )
    is_consecutive = (
        F.datediff("date", F.lag("date").over(_product_history_window())) == 1
    )
    gaps = days.select(
        *_KEY,
        (closing - (opening + purchased - sold)).alias("balance_gap"),
        F.when(
            is_consecutive, opening - F.lag(closing).over(_product_history_window())
        ).alias("carry_gap"),
    )
    return gaps.filter((F.col("balance_gap") != 0) | (F.col("carry_gap") != 0))


def roll_forward(days: DataFrame) -> DataFrame:
    """Recompute stock from the first opening balance, purchases and sales, floored at zero.

    The floored stock is the running balance plus cumulative write-offs, which equal the largest
    deficit in that balance to date. This lets two running windows replace a loop.
    """
    running_window = _product_history_window().rowsBetween(Window.unboundedPreceding, 0)
    movement = _coalesce_to_zero("purchased") - _coalesce_to_zero("sold")
    initial_stock = F.greatest(F.first("opening_stock").over(running_window), F.lit(0))
    balances = days.withColumn(
        "balance", initial_stock + F.sum(movement).over(running_window)
    )

    def cumulative_write_off(frame_end: int) -> Column:
        min_balance = F.min("balance").over(
            _product_history_window().rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return -F.least(min_balance, F.lit(0))

    book_stock = balances.withColumns(
        {
            "book_stock": F.col("balance") + cumulative_write_off(0),
            "shortfall": cumulative_write_off(0) - cumulative_write_off(-1),
        }
    )
    return book_stock.select(
        *_KEY,
        "book_stock",
        "shortfall",
        (F.col("closing_stock") - F.col("book_stock")).alias("drift"),
    )


def find_sales_mismatches(days: DataFrame, sales: DataFrame) -> DataFrame:
    """Return product-days in the inventory date range where inventory and point-of-sale units sold differ."""
    stock = materialize(
        days.select(
            *_KEY, F.col("sold").alias("stock_units"), F.lit(True).alias("reported")
        )
    )
    period_sales = _filter_sales_to_period(sales, stock).filter(F.col("quantity") > 0)
    daily_sales = period_sales.groupBy(_KEY).agg(F.sum("quantity").alias("till_units"))
    status = (
        F.when(F.col("reported").isNull(), "no_stock_row")
        .when(F.col("stock_units").isNull(), "sold_missing")
        .otherwise("mismatch")
    )
    return (
        stock.join(daily_sales, _KEY, "full")
        .select(
            *_KEY,
            "stock_units",
            _coalesce_to_zero("till_units").alias("till_units"),
            status.alias("status"),
        )
        .filter(~F.col("stock_units").eqNullSafe(F.col("till_units")))
    )


def find_stockout_episodes(
    days: DataFrame, products: DataFrame, threshold: int = LOW_STOCK
) -> DataFrame:
    """Find runs of consecutive low-stock days per known product. A run is ongoing if it includes the product's latest row."""
    flagged = days.withColumn(
        "is_last", F.lead("date").over(_product_history_window()).isNull()
    )
    low_stock = flagged.filter(F.col("closing_stock") < threshold)
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    run_id = F.unix_date("date") - F.row_number().over(_product_history_window())
    episodes = (
        low_stock.withColumn("run", run_id)
        .groupBy("product_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.min("closing_stock").alias("lowest_stock"),
            F.max("is_last").alias("ongoing"),
        )
    )
    return episodes.drop("run").join(products, "product_id", "left_semi")


def days_of_cover(days: DataFrame, products: DataFrame) -> DataFrame:
    """Return each known product's latest stock, its value at cost, and days of cover at the trailing 28-day sales rate."""
    date = F.col("date")
    closing = F.col("closing_stock")
    with_as_of = days.withColumn(
        "as_of",
        F.max(F.when(closing.isNotNull(), date)).over(Window.partitionBy("product_id")),
    )
    latest = (
        with_as_of.filter(F.datediff("as_of", date).between(0, COVER_DAYS - 1))
        .groupBy("product_id", "as_of")
        .agg(
            F.max_by(closing, date).alias("closing_stock"),
            exact_mean("sold").alias("daily_sold"),
        )
    )
    cover = F.when(
        F.col("daily_sold") > 0, F.greatest(closing, F.lit(0)) / F.col("daily_sold")
    )
    return latest.join(products.select("product_id", "cost"), "product_id").select(
        "product_id",
        "as_of",
        "closing_stock",
        (closing * F.col("cost")).cast(MONEY_TYPE).alias("stock_value"),
        "daily_sold",
        cover.alias("days_of_cover"),
    )


def reorder_list(
    cover: DataFrame, days: int = REORDER_DAYS, threshold: int = LOW_STOCK
) -> DataFrame:
    """Return the products from `days_of_cover` that need reordering to stay at the threshold for `days` more days."""
    # Round before ceil so that floating-point error in a mean such as 29 / 28 can't add an extra unit.
    demand = F.ceil(F.round(F.greatest("daily_sold", F.lit(0.0)) * days, 6))
    order_units = demand + threshold - F.greatest("closing_stock", F.lit(0))
    reorders = cover.select(
        "product_id",
        "as_of",
        "closing_stock",
        "daily_sold",
        order_units.alias("order_units"),
    )
    return reorders.filter(F.col("order_units") > 0)


def revenue_exposure(
    days: DataFrame, products: DataFrame, sales: DataFrame, threshold: int = LOW_STOCK
) -> DataFrame:
    """Return the share of low-stock days and their charged revenue per affected known product, highest revenue first."""
    is_low = (F.col("closing_stock") < threshold).alias("is_low")
    tracked_days = materialize(
        days.filter(F.col("closing_stock").isNotNull()).select(*_KEY, is_low)
    )
    daily_revenue = (
        _filter_sales_to_period(sales, tracked_days)
        .groupBy(_KEY)
        .agg(F.sum(charged_cents()).alias("cents"))
    )
    exposure = (
        tracked_days.join(daily_revenue, _KEY, "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("tracked_days"),
            F.count_if("is_low").alias("low_days"),
            safe_divide(F.count_if("is_low"), F.count("*")).alias("low_rate"),
            sum_cents_as_money("cents").alias("tracked_revenue"),
            sum_cents_as_money(F.when(F.col("is_low"), F.col("cents"))).alias(
                "low_revenue"
            ),
        )
    )
    low_stock_products = exposure.filter(F.col("low_days") > 0).join(
        products, "product_id", "left_semi"
    )
    return low_stock_products.orderBy(F.desc("low_revenue"), "product_id")


def _product_history_window():
    return Window.partitionBy("product_id").orderBy("date")


def _coalesce_to_zero(column: str) -> Column:
    return F.coalesce(F.col(column).cast("bigint"), F.lit(0))


def _filter_sales_to_period(sales: DataFrame, days: DataFrame) -> DataFrame:
    """Return sales with a product id within the date range of `days`. Literal bounds enable predicate pushdown."""
    first_day, last_day = days.agg(
        F.unix_date(F.min("date")), F.unix_date(F.max("date"))
    ).first()
    predicate = (
        F.col("transaction_date").between(
            date_from_epoch_days(first_day), date_from_epoch_days(last_day)
        )
        & F.col("product_id").isNotNull()
    )
    return sales.filter(predicate).withColumnRenamed("transaction_date", "date")
