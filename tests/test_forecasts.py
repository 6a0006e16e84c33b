"""Test monthly and weekly forecasts against worked examples and NumPy reference fits."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from storeflow.model import SALES
from storeflow.operators import forecast
from storeflow.plans import forecasts
from tests.support import data_dir, query_duckdb, sale, to_tuples

MONTHLY_REVENUE_SCHEMA = "month date, revenue decimal(38,2)"
MONTHLY_STORE_REVENUE_SQL = """
    SELECT store_id, year(transaction_date) * 12 + month(transaction_date) - 1, coalesce(sum(gross_amount), 0)::DOUBLE
    FROM pos_transactions SEMI JOIN stores USING (store_id) WHERE transaction_date IS NOT NULL GROUP BY ALL ORDER BY ALL
"""


@pytest.fixture(params=["ordinary", "messy", "empty"])
def folder(request, messy_dir, empty_dir):
    return {"ordinary": data_dir("sf0.01"), "messy": messy_dir, "empty": empty_dir}[
        request.param
    ]


def query_monthly_store_revenue(input_dir: str) -> dict[int, dict[int, float]]:
    series = defaultdict(dict)
    for store, month, revenue in to_tuples(
        query_duckdb(input_dir, MONTHLY_STORE_REVENUE_SQL)
    ):
        series[store][month] = revenue
    return series


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        ([], []),
        ([3], [("2023-04", "naive_mean_last3", 10)]),
        ([8, 9, 10, 11, 12], [("2024-01", "naive_mean_last3", 40)]),
        ([7, 8, 9, 10, 11, 12], [("2024-01", "linear_regression", 70)]),
        ([1, 2, 3, 7, 8, 11], [("2023-12", "linear_regression", 70)]),
    ],
)
def test_linear_trend_requires_six_observed_months_and_ignores_gaps(
    frame, months, expected
):
    history_df = frame(
        MONTHLY_REVENUE_SCHEMA,
        [(date(2023, month, 1), 10 * step) for step, month in enumerate(months, 1)],
    )
    assert to_tuples(forecast.forecast_chain_revenue(history_df)) == expected


def test_declining_revenue_forecast_is_negative_unless_trend_is_disabled(frame):
    history_df = frame(
        MONTHLY_REVENUE_SCHEMA,
        [(date(2023, month, 1), 61 - 10 * month) for month in range(1, 7)],
    )
    assert to_tuples(forecast.forecast_chain_revenue(history_df)) == [
        ("2023-07", "linear_regression", -9)
    ]
    assert to_tuples(forecast.forecast_chain_revenue(history_df, trend=False)) == [
        ("2023-07", "naive_mean_last3", 11)
    ]


def test_seasonal_forecast_matches_least_squares_with_monthly_intercepts(spark, folder):
    series = query_monthly_store_revenue(folder)
    last_month = max((max(months) for months in series.values()), default=0)

    def build_design_matrix(months: np.ndarray) -> np.ndarray:
        return np.column_stack([months - last_month, np.eye(12)[months % 12]])

    expected = {}
    for store, revenue in series.items():
        past, future = np.arange(min(revenue), last_month + 1), np.arange(
            last_month + 1, last_month + 13
        )
        if len(past) >= 24:
            weights = np.linalg.lstsq(
                build_design_matrix(past), [revenue.get(month, 0) for month in past]
            )[0]
            for month, value in zip(future, build_design_matrix(future) @ weights):
                expected[store, date(month // 12, month % 12 + 1, 1)] = pytest.approx(
                    (value, weights[0]), abs=1e-6
                )
    assert {
        row[:2]: row[2:]
        for row in to_tuples(forecasts.forecast_seasonal(spark, folder))
    } == expected


def test_robust_forecast_matches_iterative_huber_regression(spark, folder):
    expected = {}
    for store, revenue in query_monthly_store_revenue(folder).items():
        y = np.array(list(revenue.values()))
        num_months = len(revenue)
        if num_months >= 6:
            design_matrix = np.column_stack(
                [np.ones(num_months), np.arange(num_months) - num_months]
            )
            pseudoinverse = np.linalg.pinv(design_matrix)
            ols_weights = huber_weights = pseudoinverse @ y
            threshold = 1.345 * np.sqrt(np.mean((y - design_matrix @ ols_weights) ** 2))
            for _ in range(500):
                huber_weights = huber_weights + pseudoinverse @ np.clip(
                    y - design_matrix @ huber_weights, -threshold, threshold
                )
            expected[store] = pytest.approx(
                (num_months, ols_weights[0], huber_weights[0]), abs=1e-5
            )
    assert {
        row[0]: row[1:]
        for row in to_tuples(forecasts.forecast_robust_trend(spark, folder))
    } == expected


def test_robust_trend_reduces_outlier_influence_and_preserves_perfect_fit(frame):
    months = [(date(2023, month, 1), 100) for month in range(1, 13)]
    rows = (
        [(1, *month) for month in months]
        + [(2, *month) for month in months[:-1]]
        + [(2, months[-1][0], 10_000)]
    )
    actual_df = forecast.robust_trend(
        frame(f"store_id bigint, {MONTHLY_REVENUE_SCHEMA}", rows), ["store_id"]
    )
    (*_, baseline_ols, baseline_robust), (*_, outlier_ols, outlier_robust) = sorted(
        to_tuples(actual_df)
    )
    assert baseline_ols == baseline_robust == 100
    assert 0 < outlier_robust - 100 < (outlier_ols - 100) / 2


def test_holt_demand_forecast_matches_weekly_recurrence(frame):
    last_date = date(2024, 12, 31)
    units = {1: {0: 4, 1: 9, 5: 2}, 2: {3: 50}, 3: {0: 7}, 4: {2: 3, 100_000: 8}}
    sales = [
        sale(
            1,
            last_date - timedelta(weeks=weeks_ago),
            product_id=product,
            quantity=quantity,
        )
        for product, weekly_units in units.items()
        for weeks_ago, quantity in weekly_units.items()
    ]
    expected = {}
    for product, weekly_units in units.items():
        level, trend = weekly_units[max(weekly_units)], 0
        for weeks_ago in reversed(range(max(weekly_units))):
            previous_level = level
            level = 0.3 * weekly_units.get(weeks_ago, 0) + 0.7 * (level + trend)
            trend = 0.1 * (level - previous_level) + 0.9 * trend
        expected[product] = pytest.approx(
            (max(weekly_units) + 1, level, trend, max(level + trend, 0)), abs=1e-12
        )
    actual_df = forecast.forecast_holt_demand(
        frame(SALES.schema, sales), frame("product_id bigint", [(id,) for id in units])
    )
    assert {row[0]: row[1:] for row in to_tuples(actual_df)} == expected
