"""Approximate versions of expensive reports, and reports that are only practical with sketches.

Sums and row counts are exact. Each job documents the error bounds of its estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow.functions.money import cast_to_double
from storeflow.model import SALES
from storeflow.operators import estimates, rfm
from storeflow.operators.cleaning import filter_dated_valid_sales, build_priced_sales
from storeflow.sources.inputs import Inputs


def approx_kpis_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs in a single scan, with order and customer counts accurate to a few percent."""
    inputs = Inputs(spark, data_dir)
    return cast_to_double(
        estimates.monthly_kpis(build_priced_sales(inputs.sales, inputs.products)),
        "revenue",
    )


def approx_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign High, Medium and Low spend segments using approximate percentiles.

    Each row includes the thresholds used, which have a rank error of at most 1%.
    """
    inputs = Inputs(spark, data_dir)
    return estimates.customer_segments(inputs.sales, inputs.customers)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores using approximate quintiles, without sorting the customers.

    The measures are exact, and each cut point has a rank error of at most 1%.
    """
    inputs = Inputs(spark, data_dir)
    scores = estimates.rfm_scores(
        rfm.compute_customer_measures(build_priced_sales(inputs.sales, inputs.products))
    )
    return cast_to_double(scores.select(rfm.SCORE_COLUMNS), "monetary")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day active customers by day and store region.

    Uses valid sales with a non-null customer_id from known stores. Estimates are accurate to within 5%.
    """
    inputs = Inputs(spark, data_dir)
    return estimates.active_customers(
        filter_dated_valid_sales(inputs.sales), inputs.stores
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, stores and products with at least 1% of all sales rows, such as a house account.

    No id below 0.5% is returned, and the error in estimated row counts is under 0.25% of all sales rows.
    """
    return estimates.find_heavy_hitters(
        Inputs(spark, data_dir).sales, [field.name for field in SALES.references]
    )


def approx_sale_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amount for each store.

    Uses all charged amounts from known stores, including returns. Each estimate has a rank error of
    at most 0.5%.
    """
    inputs = Inputs(spark, data_dir)
    return estimates.sale_percentiles(inputs.sales, inputs.stores)
