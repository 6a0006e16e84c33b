"""Reports on daily inventory.

A low-stock day is one whose closing stock is below the threshold. All reports except `stockouts`
deduplicate to one row per product and date: exact duplicates count once, and days with conflicting
rows or an incomplete key are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow.operators import inventory
from storeflow.operators.inventory import LOW_STOCK, deduplicate_inventory
from storeflow.sources.inputs import Inputs


def stockouts(
    spark: SparkSession, data_dir: str, threshold: int = LOW_STOCK
) -> DataFrame:
    """Return the inventory rows whose closing stock is below the threshold.

    Includes only known products and keeps duplicates. Sorted by date descending, then by closing stock.
    """
    data = Inputs(spark, data_dir)
    return inventory.find_stockouts(data.inventory, data.products, threshold)


def stockout_episodes(
    spark: SparkSession, data_dir: str, threshold: int = LOW_STOCK
) -> DataFrame:
    """Group low-stock days into episodes, with each one's duration, minimum stock and whether it is ongoing.

    Returns one row per known product and run of consecutive low-stock days. A missing date or a null
    closing stock ends the episode.
    """
    data = Inputs(spark, data_dir)
    return inventory.find_stockout_episodes(
        deduplicate_inventory(data.inventory), data.products, threshold
    )


def stockout_revenue_exposure(
    spark: SparkSession, data_dir: str, threshold: int = LOW_STOCK
) -> DataFrame:
    """Rank products by their charged revenue on low-stock days, highest first.

    Returns one row per known product with a low-stock day, comparing those days with all days that have
    a closing stock.
    """
    data = Inputs(spark, data_dir)
    return inventory.revenue_exposure(
        deduplicate_inventory(data.inventory), data.products, data.sales, threshold
    )


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest stock, its value at cost and its days of cover.

    One row per known product, as of its latest date with a closing stock. The sales rate is the mean
    units sold over the trailing 28 days; days of cover is null unless that rate is positive.
    """
    data = Inputs(spark, data_dir)
    return inventory.days_of_cover(deduplicate_inventory(data.inventory), data.products)


def stock_reorder_list(
    spark: SparkSession,
    data_dir: str,
    days: int = inventory.REORDER_DAYS,
    threshold: int = LOW_STOCK,
) -> DataFrame:
    """Calculate the reorder quantity each product needs to avoid low stock over the next `days` days.

    Projects each known product's latest stock, floored at 0, forward at its trailing 28-day sales rate.
    Products that don't need reordering are excluded.
    """
    return inventory.reorder_list(stock_days_of_cover(spark, data_dir), days, threshold)


def inventory_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory rows that don't balance, or whose opening stock differs from the previous day's closing.

    `balance_gap` is closing - (opening + purchased - sold), and `carry_gap` is opening minus the previous
    day's closing. Each is null if a value it needs, or the previous day's row, is missing.
    """
    return inventory.find_balance_gaps(
        deduplicate_inventory(Inputs(spark, data_dir).inventory)
    )


def inventory_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute book stock from purchases and sales, and measure how far the reported stock has drifted from it.

    Returns one row per product and day, starting from the product's first opening stock. Book stock is
    floored at 0, and `shortfall` is the units sold in excess of it that day.
    """
    return inventory.roll_forward(
        deduplicate_inventory(Inputs(spark, data_dir).inventory)
    )


def inventory_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product-days where units sold differ between the inventory and sales tables.

    Covers the inventory's date range and counts only positive sales quantities. The status is
    no_stock_row, sold_missing or mismatch.
    """
    data = Inputs(spark, data_dir)
    return inventory.find_sales_mismatches(
        deduplicate_inventory(data.inventory), data.sales
    )
