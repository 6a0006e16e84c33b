"""Warehouse reports on charged revenue by month, store and product.

Unless noted otherwise, reports use uncleaned sales: duplicates and returns are included, and revenue
is the exact sum of gross_amount. An id is "known" if it exists in its dimension table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeflow.functions.money import sum_money
from storeflow.operators import inventory, product_reports, segments, store_reports
from storeflow.operators.product_reports import TOP_PRODUCTS
from storeflow.session import map_concurrently
from storeflow.sources.inputs import Inputs
from storeflow.sources.outputs import Outputs
from storeflow.toolkit.frames import union_by_name
from storeflow.toolkit.scratch import cleans_up_scratch

# Maps each of the five standard reports to the column summed for its control total.
CONTROL_COLUMNS = {
    "revenue_by_month": "revenue",
    "top_products": "revenue",
    "customer_segments": "total_spend",
    "stockouts": "closing_stock",
    "store_kpis": "revenue",
}
# The common schema used to union the standard reports, and each report's projection onto it.
LISTING_SCHEMA = (
    "report string, id bigint, date date, name string, amount decimal(38,2), segment string, "
    "closing_stock int, orders bigint, avg_discount double"
)
LISTED_COLUMNS = {
    "revenue_by_month": ["month AS date", "revenue AS amount"],
    "top_products": ["product_id AS id", "product_name AS name", "revenue AS amount"],
    "customer_segments": [
        "customer_id AS id",
        "customer_name AS name",
        "total_spend AS amount",
        "segment",
    ],
    "stockouts": ["product_id AS id", "product_name AS name", "date", "closing_stock"],
    "store_kpis": [
        "store_id AS id",
        "store_name AS name",
        "revenue AS amount",
        "orders",
        "avg_discount",
    ],
}


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charged revenue per calendar month.

    Undated sales are grouped under a null month, sorted first, so the totals reconcile with the sales table.
    """
    return store_reports.revenue_by_month(Inputs(spark, data_dir).sales)


def top_products(
    spark: SparkSession, data_dir: str, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue.

    Includes only known products with sales. Ties are broken by the lowest product_id.
    """
    data = Inputs(spark, data_dir)
    return product_reports.top_products(data.sales, data.products, count)


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's order count, revenue and mean discount.

    One row per known store with sales, sorted by revenue descending. Orders are distinct transaction ids,
    and the mean discount is unweighted.
    """
    data = Inputs(spark, data_dir)
    return store_reports.store_kpis(data.sales, data.stores)


def store_kpis_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly orders, customers and revenue at every level from store to chain, for drill-down.

    Uses the dated sales of known stores. Columns below a row's `level` are null, so only `level`
    distinguishes a subtotal from a location with a null name. Revenue is additive across levels; the
    distinct counts are not.
    """
    data = Inputs(spark, data_dir)
    return store_reports.kpi_rollup(data.sales, data.stores)


def store_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's month-over-month growth, year-over-year growth and year-to-date revenue.

    One row per store_id, including unknown ids, and month with sales. Growth is a fraction, and is null
    if the comparison month has no sales or no positive revenue.
    """
    return store_reports.revenue_growth(Inputs(spark, data_dir).sales)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's distribution of normalized payment methods.

    One row per known store and method. Methods are trimmed and lowercased, and missing ones become
    'unknown'. `row_share` sums to 1 per store.
    """
    data = Inputs(spark, data_dir)
    return store_reports.payment_method_mix(data.sales, data.stores)


def top_products_per_store(
    spark: SparkSession, data_dir: str, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top-selling products for each store.

    Includes only known stores and products. Ties are broken by the lowest product_id.
    """
    data = Inputs(spark, data_dir)
    return product_reports.top_products_per_store(
        data.sales, data.stores, data.products, count
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes: the top 80% of revenue, the next 15% and the remainder.

    Returns one row per known product with positive revenue. The class depends only on the cumulative
    share of higher-ranked products, so the top product is always class A.
    """
    data = Inputs(spark, data_dir)
    return product_reports.abc_classes(data.sales, data.products)


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly margin at current prices and costs.

    Reprices the dated, valid sales of products that have both a price and a cost. Category names aren't
    normalized, and null is treated as its own category.
    """
    data = Inputs(spark, data_dir)
    return product_reports.category_margin(data.sales, data.products)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on units per sale for each product.

    Fits a linear regression of quantity on discount to the valid sales of each known product with at
    least two distinct discounts. `r_squared` is null if the quantity is constant.
    """
    data = Inputs(spark, data_dir)
    return product_reports.discount_response(data.sales, data.products)


@cleans_up_scratch
def sales_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales denormalized with customer, store and product attributes, so dashboards need no joins.

    Each sale produces exactly one row, with null attributes for any unmatched dimension. Overwrites
    sales_wide in the output directory.
    """
    data = Inputs(spark, data_dir)
    wide_df = store_reports.denormalize_sales(
        data.sales, data.customers, data.stores, data.products
    )
    return Outputs(spark, output_dir).parquet("sales_wide", wide_df)


@cleans_up_scratch
def warehouse_reports_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five standard reports, and return the row count and control total of each as written.

    Revenue by month, top products, customer segments, stockouts and store KPIs are each written as
    Parquet in their own sort order, overwriting any previous output.
    """
    reports = write_standard_reports(
        Inputs(spark, data_dir), Outputs(spark, output_dir)
    )
    return union_by_name(
        reports[name].agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            sum_money(column).alias("total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def write_standard_reports(data: Inputs, outputs: Outputs) -> dict[str, DataFrame]:
    """Write each report as Parquet in its own sort order, and return the DataFrames read back, keyed by name."""
    sales = data.sales
    customers = data.customers
    products = data.products
    stores = data.stores
    stock = data.inventory
    builders = {
        "revenue_by_month": lambda: store_reports.revenue_by_month(sales),
        "top_products": lambda: product_reports.top_products(sales, products),
        "customer_segments": lambda: segments.customer_segments(sales, customers),
        "stockouts": lambda: inventory.find_stockouts(stock, products),
        "store_kpis": lambda: store_reports.store_kpis(sales, stores),
    }
    reports = map_concurrently(
        data.spark, lambda name: outputs.parquet(name, builders[name]()), builders
    )
    return dict(zip(builders, reports))


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the standard reports into `LISTING_SCHEMA`, filling missing columns with nulls."""
    schema = StructType.fromDDL(LISTING_SCHEMA)
    projected_dfs = (
        reports[name].selectExpr(f"'{name}' AS report", *columns)
        for name, columns in LISTED_COLUMNS.items()
    )
    return union_by_name(df.to(schema) for df in projected_dfs)
