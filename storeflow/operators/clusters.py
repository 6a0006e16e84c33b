"""Cluster customers by recency, frequency and spend.

The model is an MLlib pipeline that includes feature scaling, so a saved model can assign new customers
to clusters from their unscaled measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.operators.rfm import MEASURES
from storeflow.session import map_concurrently

NUM_CLUSTERS = 5

_MAX_ITERATIONS = 300


def fit(
    measures: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    seeds: Sequence[int] = (1, 2, 3),
) -> PipelineModel | None:
    """Fit k-means on the standardized log1p of the measures, clipping negatives to 0. Return None for empty input.

    A single run can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
    """
    if measures.isEmpty():
        return None
    log_exprs = ", ".join(
        f"log1p(greatest(double({name}), 0)) AS log_{name}" for name in MEASURES
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in MEASURES], outputCol="logs"
        ),
        StandardScaler(inputCol="logs", outputCol="point", withMean=True),
    ]
    preprocessor = Pipeline(stages=stages).fit(measures)
    features = preprocessor.transform(measures).select("point")
    k_means = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=num_clusters,
        initSteps=4,
        tol=0.01,
    )
    k_means.setMaxIter(_MAX_ITERATIONS)
    models = map_concurrently(
        measures.sparkSession,
        lambda seed: k_means.copy().setSeed(seed).fit(features),
        seeds,
    )
    if any(model.summary.numIter >= _MAX_ITERATIONS for model in models):
        raise ArithmeticError(
            f"The customer groups didn't settle in {_MAX_ITERATIONS} passes"
        )
    return PipelineModel(
        [
            *preprocessor.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    )


def assign(measures: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add each customer's `cluster`."""
    if model is None or not model.stages:
        return measures.withColumn("cluster", F.lit(None).cast("int"))
    return model.transform(measures).select(*measures.columns, "cluster")
