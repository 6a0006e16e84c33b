"""Tests for the daily forecasting models, evaluated on holdout periods."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.model import PRODUCTS, SALES, STORES
from storeflow.operators import changing_trend, daily_forecast
from storeflow.operators.cleaning import filter_dated_valid_sales, build_priced_sales
from storeflow.plans import forecasts
from storeflow.sources.inputs import Inputs
from storeflow.toolkit.scratch import materialize
from tests.support import (
    assert_tables_equal,
    data_dir,
    query_duckdb,
    sale,
    to_tuples,
    write_tables,
)

HOLDOUT_COUNTS_SQL = """
    WITH kept AS (
        SELECT category, transaction_date, max(transaction_date) OVER () - 28 AS cutoff
        FROM pos_transactions JOIN products USING (product_id)
        WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 0.9 AND category IS NOT NULL
    ), days AS (
        SELECT category, cutoff + unnest(range(1, 29))::INT AS date
        FROM (SELECT DISTINCT category, cutoff FROM kept WHERE transaction_date <= cutoff)
    )
    SELECT category, date, count(*) FILTER (transaction_date = date) AS actual,
           count(*) FILTER (cutoff - transaction_date BETWEEN 0 AND 363) / 364 AS baseline
    FROM days JOIN kept USING (category) GROUP BY category, date
"""


def error_ratio_to_baseline(predictions_df: DataFrame) -> float:
    model_sse, baseline_sse = (
        F.sum((F.col(name) - F.col("actual")) ** 2)
        for name in ("predicted", "baseline")
    )
    return predictions_df.agg(model_sse / baseline_sse).first()[0]


def make_daily_series(revenue: np.ndarray, ahead: int = 60) -> pd.DataFrame:
    day_offsets = np.arange(1 - len(revenue), ahead + 1)
    return pd.DataFrame(
        {
            "store_id": 1,
            "ahead": day_offsets,
            "revenue": np.pad(revenue, (0, ahead)),
            "season": 1.0,
        }
    )


@pytest.mark.parametrize(
    ("scale", "bar"), [("sf0.001", 1.25), ("sf0.01", 0.9), ("sf0.1", 0.9)]
)
def test_category_volume_holdout_error_ratio_is_within_threshold(spark, scale, bar):
    forecast_df = forecasts.forecast_daily_learned(spark, data_dir(scale))
    assert_tables_equal(
        forecast_df.drop("predicted"), query_duckdb(data_dir(scale), HOLDOUT_COUNTS_SQL)
    )
    assert error_ratio_to_baseline(forecast_df) <= bar


def test_holdout_sales_do_not_leak_into_predictions(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    valid_df = filter_dated_valid_sales(inputs.sales)
    original_forecast_df = daily_forecast.forecast_category_volume(
        valid_df, inputs.products
    )
    holdout_df = valid_df.where(
        F.col("transaction_date") >= original_forecast_df.agg(F.min("date")).first()[0]
    )
    perturbed_forecast_df = daily_forecast.forecast_category_volume(
        valid_df.union(holdout_df), inputs.products
    )
    assert_tables_equal(
        perturbed_forecast_df.drop("actual"), original_forecast_df.drop("actual")
    )


@pytest.mark.parametrize(
    ("sold_on", "copies"),
    [("1924-05-01", 1), ("0001-01-01", 1), ("2024-06-05", 20_000)],
)
def test_forecast_is_robust_to_misdated_or_duplicate_sales(
    spark, frame, sold_on, copies
):
    inputs = Inputs(spark, data_dir("sf0.01"))
    product_id = inputs.products.dropna(subset=["category"]).first().product_id

    def compute_squared_error(sales_df: DataFrame) -> float:
        forecast_df = daily_forecast.forecast_category_volume(
            filter_dated_valid_sales(sales_df), inputs.products
        )
        return forecast_df.agg(
            F.sum((F.col("predicted") - F.col("actual")) ** 2)
        ).first()[0]

    bad_sales_df = frame(
        SALES.schema, [sale(1, sold_on, product_id=product_id)] * copies
    )
    assert compute_squared_error(
        inputs.sales.unionByName(bad_sales_df)
    ) == pytest.approx(compute_squared_error(inputs.sales), rel=0.05)


@pytest.mark.parametrize(
    "days",
    [[], ["2024-12-31"], ["2024-12-03", "2024-12-31"], ["2020-01-01", "2024-12-31"]],
)
def test_sparse_history_yields_valid_forecasts(spark, tmp_path, days):
    input_dir = write_tables(
        tmp_path,
        pos_transactions=[sale(1, day) for day in days],
        products=[{"product_id": 1, "category": "Toys"}],
        stores=[{"store_id": 1}],
    )
    volume_forecast_df = forecasts.forecast_daily_learned(spark, input_dir)
    assert_tables_equal(
        volume_forecast_df.drop("predicted"),
        query_duckdb(input_dir, HOLDOUT_COUNTS_SQL),
    )
    assert all(
        0 <= predicted <= 2
        for (predicted,) in to_tuples(volume_forecast_df.select("predicted"))
    )
    revenue_forecast_df = forecasts.forecast_with_intervals(
        spark, input_dir, days=3
    ).select("forecast_revenue", "lower", "upper")
    assert to_tuples(revenue_forecast_df) == ([(0, 0, 0)] * 3 if days else [])


def test_messy_sales_yield_finite_forecasts_within_prediction_intervals(
    either_scale, messy_dir
):
    volume_forecast_df = forecasts.forecast_daily_learned(either_scale, messy_dir)
    assert_tables_equal(
        volume_forecast_df.drop("predicted"),
        query_duckdb(messy_dir, HOLDOUT_COUNTS_SQL),
    )
    assert all(
        0 <= predicted < math.inf
        for (predicted,) in to_tuples(volume_forecast_df.select("predicted"))
    )
    revenue_forecast_df = forecasts.forecast_with_intervals(
        either_scale, messy_dir, days=10
    )
    intervals = to_tuples(
        revenue_forecast_df.select("lower", "forecast_revenue", "upper")
    )
    assert len(intervals) == 10 * Inputs(either_scale, messy_dir).stores.count()
    assert all(
        0 <= lower <= revenue <= upper < math.inf for lower, revenue, upper in intervals
    )


def test_store_forecast_beats_mean_baseline_and_meets_interval_coverage_on_holdout(
    spark,
):
    inputs = Inputs(spark, data_dir("sf0.1"))
    priced_df = build_priced_sales(inputs.sales, inputs.products)
    cutoff = priced_df.agg(F.max("transaction_date")).first()[0] - timedelta(91)
    actuals_df = priced_df.groupBy(
        "store_id", F.col("transaction_date").alias("date")
    ).agg(F.sum("amount").alias("actual"))
    last_year_df = actuals_df.where(F.datediff(F.lit(cutoff), "date").between(0, 363))
    baseline_df = last_year_df.groupBy("store_id").agg(
        (F.sum("actual") / 364).alias("baseline")
    )
    forecast_df = daily_forecast.forecast_store_revenue(
        priced_df.where(F.col("transaction_date") <= cutoff), inputs.stores, 91, 0.8
    )
    eval_df = (
        forecast_df.join(actuals_df, ["store_id", "date"], "left")
        .join(baseline_df, "store_id", "left")
        .fillna(0)
    )
    eval_df = materialize(eval_df.withColumnRenamed("forecast_revenue", "predicted"))
    assert (
        0.75
        < eval_df.where(F.col("actual").between(F.col("lower"), F.col("upper"))).count()
        / eval_df.count()
        < 0.95
    )

    sum_exprs = [
        F.sum(name).alias(name) for name in ("actual", "baseline", "predicted")
    ]
    assert (
        error_ratio_to_baseline(
            eval_df.groupBy("store_id", F.weekofyear("date")).agg(*sum_exprs)
        )
        < 0.8
    )

    # Daily revenue per store is mostly noise, so benchmark it against an oracle fitted on the holdout itself.
    def mean_by(*partition_cols: Column | str) -> Column:
        return F.avg("actual").over(Window.partitionBy(*partition_cols))

    oracle_prediction = (
        mean_by("store_id")
        * mean_by(F.month("date"))
        * mean_by(F.weekday("date"))
        / mean_by() ** 2
    )
    oracle_gain = 1 - error_ratio_to_baseline(
        eval_df.withColumn("predicted", oracle_prediction)
    )
    assert 1 - error_ratio_to_baseline(eval_df) > 0.8 * oracle_gain


def test_forecast_follows_trend_after_changepoint_and_interval_widens():
    noise = np.random.default_rng(1).normal(0, 5, 730)
    revenue = (
        np.concatenate([np.linspace(100, 200, 365), np.linspace(200, 150, 365)]) + noise
    )
    forecast_pdf = changing_trend.forecast_series(
        make_daily_series(revenue, ahead=365), 0.8
    )
    assert forecast_pdf["trend"].iloc[0] == pytest.approx(150, rel=0.1)
    assert forecast_pdf["trend"].is_monotonic_decreasing
    interval_width = forecast_pdf["upper"] - forecast_pdf["lower"]
    assert interval_width.iloc[-1] > interval_width.iloc[0]


def test_store_trend_is_robust_to_single_outlier():
    revenue = np.full(700, 80.0)
    revenue[-40] = 1e6
    assert changing_trend.forecast_series(make_daily_series(revenue), 0.8)[
        "trend"
    ].iloc[0] == pytest.approx(80, rel=0.05)


def test_forecast_ignores_temporary_closure_and_is_zero_for_closed_store():
    open_period = np.full(300, 80.0)
    closed_period = np.zeros(90)
    reopened_pdf = changing_trend.forecast_series(
        make_daily_series(
            np.concatenate([open_period, closed_period, open_period[:20]])
        ),
        0.8,
    )
    closed_pdf = changing_trend.forecast_series(
        make_daily_series(np.concatenate([open_period, closed_period])), 0.8
    )
    assert list(reopened_pdf["forecast_revenue"]) == pytest.approx([80] * 60)
    assert not closed_pdf["upper"].any()
    assert set(reopened_pdf["status"]) == {"open"} and set(closed_pdf["status"]) == {
        "closed"
    }


def test_seasonal_peak_is_not_treated_as_outlier():
    series_pdf = make_daily_series(np.full(700, 80.0))
    series_pdf.loc[series_pdf["ahead"] % 50 == 0, ["revenue", "season"]] *= 12
    assert list(
        changing_trend.forecast_series(series_pdf, 0.8)["trend"]
    ) == pytest.approx([80] * 60)


def test_misdated_sales_do_not_mark_stores_closed(spark, frame):
    inputs = Inputs(spark, data_dir("sf0.01"))
    ids = {
        "store_id": inputs.stores.first().store_id,
        "product_id": inputs.products.dropna().first().product_id,
    }

    def summarize_forecast(*outlier_dates: str) -> tuple:
        sales_df = inputs.sales.unionByName(
            frame(SALES.schema, [sale(1, day, **ids) for day in outlier_dates])
        )
        forecast_df = daily_forecast.forecast_store_revenue(
            build_priced_sales(sales_df, inputs.products), inputs.stores
        )
        return tuple(
            forecast_df.agg(
                F.sum("forecast_revenue"),
                F.min("date"),
                F.expr("count_if(status != 'open')"),
            ).first()
        )

    total_revenue, *start_and_closures = summarize_forecast()
    for outlier_dates in (["2025-12-15"], ["2042-06-05", "2042-06-06", "0001-01-01"]):
        assert summarize_forecast(*outlier_dates) == (
            pytest.approx(total_revenue, rel=0.01),
            *start_and_closures,
        )


def test_oldest_of_eight_years_of_history_affects_forecast(spark, frame):
    dates = pd.date_range("2017-01-01", "2024-12-31").date
    products_df = frame(PRODUCTS.schema, [(1, "Toys", "", "", 1, 10)])
    stores_df = frame(STORES.schema, [(1,)])

    def compute_forecast_peaks(sale_dates: list) -> tuple[float, float]:
        sales_df = frame(SALES.schema, [sale(1, day) for day in sale_dates])
        revenue_forecast_df = daily_forecast.forecast_store_revenue(
            build_priced_sales(sales_df, products_df), stores_df, 7
        )
        volume_forecast_df = daily_forecast.forecast_category_volume(
            sales_df, products_df
        )
        return (
            revenue_forecast_df.agg(F.max("forecast_revenue")).first()[0],
            volume_forecast_df.agg(F.max("predicted")).first()[0],
        )

    mondays_of_2017 = list(dates[1:365:7])
    for baseline_peak, boosted_peak in zip(
        compute_forecast_peaks(list(dates)),
        compute_forecast_peaks([*dates, *mondays_of_2017 * 3]),
    ):
        assert boosted_peak > 1.02 * baseline_peak


def test_forecast_starts_day_after_as_of_date(spark, messy_dir):
    forecast_df = forecasts.forecast_with_intervals(
        spark, messy_dir, days=1, as_of="2024-03-31"
    )
    assert to_tuples(forecast_df.selectExpr("string(date)").distinct()) == [
        ("2024-04-01",)
    ]


def test_moving_holiday_uplift_applies_only_to_stores_in_its_region(frame):
    holiday_dates = ["2022-04-17", "2023-04-09", "2024-03-31", "2025-01-20"]
    dates = pd.date_range("2022-01-01", "2024-12-31").strftime("%Y-%m-%d")
    sales = [
        sale(1, day, store_id=1, quantity=15 if day in holiday_dates else 10)
        for day in dates
    ]
    sales += [sale(2, day, store_id=2, quantity=10) for day in dates]
    priced_df = build_priced_sales(
        frame(SALES.schema, sales),
        frame(PRODUCTS.schema, [{"product_id": 1, "price": 10}]),
    )
    stores_df = frame(
        STORES.schema, [{"store_id": 1, "region": "North"}, {"store_id": 2}]
    )
    holiday_rows = [
        *((day, "Fair", "North") for day in holiday_dates * 2),
        (None, "Fair", None),
        ("2025-01-20", None, None),
    ]
    holidays_df = frame("date date, name string, region string", holiday_rows)
    forecast_df = daily_forecast.forecast_store_revenue(
        priced_df, stores_df, 30, listed_holidays=holidays_df
    ).where("date = '2025-01-20'")
    assert dict(
        to_tuples(forecast_df.select("store_id", "forecast_revenue"))
    ) == pytest.approx({1: 150, 2: 100}, rel=0.05)
