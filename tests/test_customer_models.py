"""Tests for the customer ML models: agreement with NumPy reference fits and save/load round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from storeflow.operators import clusters, repeat_purchase
from storeflow.operators.cleaning import filter_dated_valid_sales
from storeflow.plans import customers
from storeflow.plans.statements import load_sql
from storeflow.sources.inputs import Inputs
from tests.support import (
    assert_tables_equal,
    data_dir,
    query_duckdb,
    sale,
    to_tuples,
    write_tables,
)

MEASURE_COLUMNS = ["recency", "frequency", "monetary"]
HISTORICAL_FEATURES_SQL = """
    WITH sales AS (
        SELECT *, max(transaction_date) OVER () - {days} AS day,
               max(transaction_date) OVER (PARTITION BY customer_id) AS last_ever
        FROM pos_transactions WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 0.9 AND customer_id IS NOT NULL
    )
    SELECT customer_id, (last_ever > day)::INT AS label, 1 AS constant, ln(1 + (day - max(transaction_date))) AS r,
           ln(1 + count(DISTINCT transaction_id)) AS f, ln(1 + greatest(sum(gross_amount), 0)) AS m
    FROM sales WHERE transaction_date <= day GROUP BY customer_id, day, last_ever ORDER BY customer_id
"""


@pytest.fixture(params=["sf0.001", "sf0.01", "messy"])
def folder(request, messy_dir):
    return messy_dir if request.param == "messy" else data_dir(request.param)


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(60):
        centroids = [rng.choice(points)]
        while len(centroids) < 5:
            min_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for _ in range(40):
            distances = squared_distances_to_centroids(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_clusters_converge_with_near_optimal_cost(spark, folder, tmp_path):
    clusters_df = customers.rfm_clusters(spark, folder, str(tmp_path))
    actual = clusters_df.toArrow()
    expected_measures = query_duckdb(folder, load_sql("rfm_scores")).select(
        ["customer_id", *MEASURE_COLUMNS]
    )
    assert_tables_equal(actual.drop_columns("cluster"), expected_measures)

    log_features = np.log1p(
        np.maximum(actual.select(MEASURE_COLUMNS).to_pandas().to_numpy(float), 0)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = actual["cluster"].to_numpy()
    distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == set(range(5))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert distances[np.arange(len(points)), labels].sum() <= 1.15 * best_kmeans_cost(
        points
    )

    loaded_model = PipelineModel.load(str(tmp_path / "rfm_clusters_model"))
    assert_tables_equal(
        clusters.assign(clusters_df.drop("cluster"), loaded_model), actual
    )


@pytest.mark.parametrize("kinds", [0, 1, 3, 5])
def test_few_distinct_customer_profiles_get_one_cluster_each(frame, kinds):
    rows = [
        (7, 1, 10**profile)
        for profile in range(kinds)
        for _ in range(300 if profile == 0 else 1)
    ]
    measures_df = frame("recency int, frequency bigint, monetary decimal(38,2)", rows)
    assignments = set(
        to_tuples(clusters.assign(measures_df, clusters.fit(measures_df)))
    )
    assert len(assignments) == len({row[-1] for row in assignments}) == kinds


def test_repeat_purchase_probabilities_match_newton_method_fit(spark, folder, tmp_path):
    train_pdf, scoring_pdf = (
        query_duckdb(folder, HISTORICAL_FEATURES_SQL.format(days=days)).to_pandas()
        for days in (90, 0)
    )
    features = ["constant", "r", "f", "m"]
    x = train_pdf[features].to_numpy(float)
    penalty = np.diag([0, 1, 1, 1])
    weights = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty,
            x.T @ (p - train_pdf["label"]) + penalty @ weights,
        )
    expected = dict(
        zip(
            scoring_pdf["customer_id"],
            1 / (1 + np.exp(-scoring_pdf[features].to_numpy(float) @ weights)),
        )
    )

    predictions_df = customers.repeat_purchase_model(spark, folder, str(tmp_path))
    assert dict(to_tuples(predictions_df)) == pytest.approx(expected, rel=1e-7)

    _, scoring_df = repeat_purchase.build_feature_snapshots(
        filter_dated_valid_sales(Inputs(spark, folder).sales)
    )
    loaded_model = repeat_purchase.Model.load(
        spark, str(tmp_path / "repeat_purchase_model")
    )
    assert_tables_equal(repeat_purchase.score(scoring_df, loaded_model), predictions_df)


@pytest.mark.parametrize("days", [[], ["2024-12-01"], ["2024-01-01", "2024-12-01"]])
def test_probability_is_null_unless_training_data_has_both_classes(
    spark, tmp_path, days
):
    input_dir = write_tables(
        tmp_path, pos_transactions=[sale(id, day) for id, day in enumerate(days)]
    )
    assert to_tuples(customers.repeat_purchase_model(spark, input_dir)) == (
        [(1, None)] if days else []
    )


def test_run_without_training_data_leaves_no_stale_model(spark, empty_dir, tmp_path):
    repeat_purchase.Model().table(spark).write.parquet(
        str(tmp_path / "repeat_purchase_model")
    )
    customers.repeat_purchase_model(spark, empty_dir, str(tmp_path))
    customers.rfm_clusters(spark, empty_dir, str(tmp_path))
    assert (
        repeat_purchase.Model.load(spark, str(tmp_path / "repeat_purchase_model"))
        is None
    )
    assert PipelineModel.load(str(tmp_path / "rfm_clusters_model")).stages == []
