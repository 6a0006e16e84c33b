"""Customer analysis: spend segments, RFM scores, cohorts and ML models.

Segments are based on the amounts charged to known customers. RFM uses the dated, valid sales of any
customer_id: recency is the days from the customer's last sale to the latest sale overall, frequency is
their distinct order count, and monetary value is their repriced spend.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.money import cast_to_double
from storeflow.operators import clusters, repeat_purchase, rfm, segments
from storeflow.operators.cleaning import filter_dated_valid_sales, build_priced_sales
from storeflow.operators.segments import HIGH_PERCENTILE, MEDIUM_PERCENTILE
from storeflow.sources.inputs import Inputs
from storeflow.sources.outputs import Outputs
from storeflow.toolkit.scratch import materialize


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    medium: int = MEDIUM_PERCENTILE,
    high: int = HIGH_PERCENTILE,
) -> DataFrame:
    """Segment customers with sales into High, Medium or Low using two percentiles of total spend.

    The percentiles are exact and interpolated, and act as inclusive lower bounds. A customer whose
    amounts are all null is Low. Results are ordered by spend descending.
    """
    inputs = Inputs(spark, data_dir)
    return segments.customer_segments(inputs.sales, inputs.customers, medium, high)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manually entered account types with computed spend segments.

    Returns customer count and total spend per pair of stored and computed segment. The computed segment
    is 'None' for customers with no sales.
    """
    inputs = Inputs(spark, data_dir)
    return segments.segment_profile(inputs.sales, inputs.customers)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year segment transitions, including customers who become active or inactive.

    Percentiles are computed per calendar year. A customer's segment is 'None' in years they have no sales.
    """
    inputs = Inputs(spark, data_dir)
    return segments.segment_migration(inputs.sales, inputs.customers)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each signup cohort.

    Returns one row per signup month and calendar month offset with valid sales. `retention` is the share of
    the cohort that made a purchase. Revenue is based on charged amounts.
    """
    inputs = Inputs(spark, data_dir)
    return segments.cohort_retention(inputs.sales, inputs.customers)


def rfm_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every customer 1 to 5 on recency, frequency and monetary value, and write the scores as CSV.

    The scores are exact quintiles (5 is best), and `rfm_score` concatenates the three digits. Issues a
    `RepeatedEdgesWarning` if ties produce duplicate quintile edges.
    """
    outputs = Outputs(spark, output_dir)
    scores = rfm.score(
        _load_customer_measures(Inputs(spark, data_dir, outputs))
    ).select(rfm.SCORE_COLUMNS)
    outputs.csv("rfm_scores", scores)
    return cast_to_double(scores, "monetary")


def rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quintile edges of each RFM measure and flag duplicates.

    Edge 0 is the minimum and edge 5 the maximum. Duplicate edges indicate uneven or empty bins.
    """
    return rfm.quintile_edges(_load_customer_measures(Inputs(spark, data_dir)))


def rfm_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores within each customer's home region, so each region has its own top customers.

    Returns one row per known customer. Region values are not normalized, and null is its own group.
    """
    inputs = Inputs(spark, data_dir)
    measures = materialize(
        _load_customer_measures(inputs).join(
            inputs.customers.select("customer_id", "region"), "customer_id"
        )
    )
    scores = rfm.score_by_group(measures, "region")
    return cast_to_double(
        scores.select("customer_id", "region", *rfm.MEASURES, "rfm_score"), "monetary"
    )


def rfm_quarterly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by RFM score as of the end of each past quarter.

    Each quarter is scored on all sales through its last day, with recency measured from that day.
    """
    inputs = Inputs(spark, data_dir)
    history = materialize(
        rfm.quarterly_measures(build_priced_sales(inputs.sales, inputs.products))
    )
    scores = rfm.score_by_group(history, "quarter_end")
    return scores.groupBy("quarter_end", "rfm_score").agg(
        F.count("*").alias("customers")
    )


def rfm_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five customer clusters and save the model, including feature scaling, as rfm_clusters_model.

    Returns each customer's measures and `cluster`, an unordered label from 0 to 4. The saved MLlib pipeline
    can assign new customers. If there are no customers, an empty pipeline overwrites any existing model.
    """
    outputs = Outputs(spark, output_dir)
    measures = _load_customer_measures(Inputs(spark, data_dir, outputs)).select(
        "customer_id", *rfm.MEASURES
    )
    model = clusters.fit(measures)
    (model or PipelineModel([])).write().overwrite().save(
        outputs.path("rfm_clusters_model")
    )
    return cast_to_double(clusters.assign(measures, model), "monetary")


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's 90-day purchase probability and save the model as repeat_purchase_model.

    Trains on features as of 90 days before the last sale, using charged spend, and scores the current
    features. Unless the training data contains both repeat and non-repeat customers, the probability
    is null and an empty table overwrites any existing model.
    """
    outputs = Outputs(spark, output_dir)
    training_set, scoring_set = repeat_purchase.build_feature_snapshots(
        filter_dated_valid_sales(Inputs(spark, data_dir, outputs).sales)
    )
    model = repeat_purchase.fit(training_set)
    outputs.parquet(
        "repeat_purchase_model",
        (model or repeat_purchase.Model()).table(spark).limit(1 if model else 0),
    )
    return repeat_purchase.score(scoring_set, model)


def _load_customer_measures(inputs: Inputs) -> DataFrame:
    return rfm.compute_customer_measures(
        build_priced_sales(inputs.sales, inputs.products)
    )
