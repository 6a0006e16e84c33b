"""Predict each customer's repeat-purchase probability from recency, frequency and monetary value (RFM).

The model is a logistic regression on ln(1 + x) of the three features. With four weights, Newton's
method needs one aggregation per iteration and fully converges in about six. MLlib's L-BFGS takes
several times as many passes over the customers and stops short of the optimum.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, fields

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.dates import date_from_epoch_days
from storeflow.functions.money import charged_cents, sum_cents_as_money
from storeflow.operators.rfm import MEASURES
from storeflow.toolkit.frames import create_literal_df
from storeflow.toolkit.scratch import materialize

HORIZON_DAYS = 90

_MAX_ITERATIONS = 50
# Convergence is quadratic, so it is safe to stop once every weight update is below this tolerance.
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Model:
    """Logistic regression coefficients: the intercept and one weight per RFM feature."""

    intercept: float = 0.0
    recency: float = 0.0
    frequency: float = 0.0
    monetary: float = 0.0

    @staticmethod
    def load(spark: SparkSession, path: str) -> Model | None:
        """Load a model whose `table` was written as Parquet. Return None if it is empty (no model could be fitted)."""
        weights = spark.read.parquet(path).first()
        return Model(**weights.asDict()) if weights else None

    def table(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark,
            [astuple(self)],
            ", ".join(f"{weight.name} double" for weight in fields(self)),
        )

    def probability(self) -> Column:
        return 1 / (
            1
            + F.exp(
                -sum(
                    feature * weight
                    for feature, weight in zip(_feature_columns(), astuple(self))
                )
            )
        )


def build_feature_snapshots(
    valid_sales: DataFrame, horizon: int = HORIZON_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Build the training and current snapshots of each customer's RFM features in one pass.

    The training cutoff is `horizon` days before the last sale, and `label` is 1 if the customer
    purchased after it. Monetary value is the amount charged at the point of sale.
    """
    sales = valid_sales.dropna(subset=["customer_id"]).withColumn(
        "cents", charged_cents()
    )
    max_date = date_from_epoch_days(
        sales.agg(F.unix_date(F.max("transaction_date"))).first()[0]
    )
    cutoff = F.date_sub(max_date, horizon)
    date = F.col("transaction_date")

    def mask_after_cutoff(column: str) -> Column:
        return F.when(date <= cutoff, F.col(column))

    orders = sales.groupBy("customer_id", "transaction_id").agg(
        F.max(date).alias("last_date"),
        F.max(mask_after_cutoff("transaction_date")).alias("last_date_then"),
        F.sum("cents").alias("cents"),
        F.sum(mask_after_cutoff("cents")).alias("cents_then"),
    )

    def aggregate_rfm(suffix: str, as_of: Column) -> Column:
        last_date = F.col(f"last_date{suffix}")
        return F.struct(
            F.datediff(as_of, F.max(last_date)).alias("recency"),
            F.count(F.when(last_date.isNotNull(), F.col("transaction_id"))).alias(
                "frequency"
            ),
            sum_cents_as_money(f"cents{suffix}").alias("monetary"),
        )

    snapshots = materialize(
        orders.groupBy("customer_id").agg(
            aggregate_rfm("", max_date).alias("now"),
            aggregate_rfm("_then", cutoff).alias("then"),
        )
    )
    label = (F.col("now.recency") < horizon).cast("double").alias("label")
    training = snapshots.filter(F.col("then.recency").isNotNull()).select(
        "customer_id", "then.*", label
    )
    return training, snapshots.select("customer_id", "now.*")


def fit(training: DataFrame) -> Model | None:
    """Fit the model by minimising summed log loss plus an L2 penalty of half the squared feature weights.

    Returns None unless both classes are present.
    """
    row_count, positive_count = training.agg(F.count("*"), F.sum("label")).first()
    if not row_count or positive_count in (0, row_count):
        return None
    features, p = _feature_columns(), F.col("p")
    error, variance = p - F.col("label"), p * (1 - p)
    gradient_expr = F.array(*(F.sum(error * x) for x in features))
    hessian_expr = F.array(
        *(F.array(*(F.sum(variance * x * y) for y in features)) for x in features)
    )
    penalty = np.diag([0.0, 1.0, 1.0, 1.0])
    weights = np.zeros(len(features))
    for _ in range(_MAX_ITERATIONS):
        gradient, hessian = (
            training.withColumn("p", Model(*weights.tolist()).probability())
            .agg(gradient_expr, hessian_expr)
            .first()
        )
        step = np.linalg.solve(hessian + penalty, gradient + penalty @ weights)
        weights -= step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return Model(*weights.tolist())
    raise ArithmeticError(
        f"The repeat-purchase model didn't settle in {_MAX_ITERATIONS} steps"
    )


def score(features: DataFrame, model: Model | None) -> DataFrame:
    """Return each customer's `probability` of purchasing within the horizon, or null if there is no model."""
    probability = F.lit(None).cast("double") if model is None else model.probability()
    return features.select("customer_id", probability.alias("probability"))


def _feature_columns() -> list[Column]:
    """Return a constant 1 for the intercept, then ln(1 + x) of each RFM feature with negative x clipped to 0."""
    return [
        F.lit(1.0),
        *(
            F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
            for name in MEASURES
        ),
    ]
