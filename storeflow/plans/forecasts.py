"""Revenue and unit forecasts at the chain, store, category and product level."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storeflow.functions.money import cast_to_double
from storeflow.operators import daily_forecast, forecast
from storeflow.operators.changing_trend import ForecastSettings
from storeflow.operators.cleaning import filter_dated_valid_sales, build_priced_sales
from storeflow.operators.kpis import monthly_revenue
from storeflow.operators.store_reports import monthly_store_revenue
from storeflow.sources.inputs import Inputs
from storeflow.sources.outputs import Outputs
from storeflow.toolkit.scratch import cleans_up_scratch

_STORE_KEY = ["store_id"]
_DEFAULT_SETTINGS = ForecastSettings()


def forecast_next_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next month's repriced revenue and write it as CSV.

    Uses a linear trend given at least six months with sales, and a three-month mean otherwise. Months
    without sales are skipped, and an empty history produces no rows.
    """
    return _write_chain_forecast(
        spark, data_dir, output_dir, "forecast_next_month", trend=True
    )


def forecast_naive_last3(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean of the last three months as next month's forecast, regardless of history length."""
    return _write_chain_forecast(
        spark, data_dir, output_dir, "forecast_naive_last3", trend=False
    )


def forecast_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's revenue for each store from its own history.

    Returns one row per store_id, including unknown ids, for the month after that store's last observed
    month. Revenue is repriced, unrounded and may be negative.
    """
    forecast_df = forecast.next_month(
        _repriced_monthly_store_revenue(Inputs(spark, data_dir)), _STORE_KEY
    )
    return forecast_df.drop("last_month").withColumnRenamed(
        "forecast", "forecast_revenue"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear trend and three-month mean forecasts for each store.

    Returns one row per store and month with at least six prior observed months. Both forecasts use
    only prior months, and errors are absolute.
    """
    return forecast.backtest(
        _repriced_monthly_store_revenue(Inputs(spark, data_dir)), _STORE_KEY
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two forecast methods for each store by their mean backtest error and bias."""
    return forecast.compute_backtest_accuracy(
        forecast_backtest(spark, data_dir), _STORE_KEY
    )


def forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of charged revenue with yearly seasonality for stores with two years of history.

    Fits one slope and twelve monthly intercepts per known store. Months without sales are zero-filled
    up to the latest month across all stores.
    """
    return forecast.seasonal(
        _charged_monthly_store_revenue(Inputs(spark, data_dir)), _STORE_KEY
    )


def forecast_robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's charged revenue per store with a trend robust to spikes and data entry errors.

    Returns one row per known store with at least six months of sales, with both the robust and the
    least-squares forecast.
    """
    return forecast.robust_trend(
        _charged_monthly_store_revenue(Inputs(spark, data_dir)), _STORE_KEY
    )


def forecast_units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's units per product for purchase planning.

    Applies the linear trend or three-month mean to each known product's valid sales, starting from its
    first month. Months without sales are zero-filled, and forecasts are floored at 0.
    """
    data = Inputs(spark, data_dir)
    return forecast.forecast_product_units(
        filter_dated_valid_sales(data.sales), data.products
    )


def forecast_smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's units per product with Holt's exponential smoothing, which favours recent demand.

    Smooths the level and trend of each known product's weekly valid units, with weeks counted back from
    the latest sale. Forecasts are floored at 0.
    """
    data = Inputs(spark, data_dir)
    return forecast.forecast_holt_demand(
        filter_dated_valid_sales(data.sales), data.products
    )


def forecast_daily_learned(
    spark: SparkSession,
    data_dir: str,
    half_life_years: float = _DEFAULT_SETTINGS.half_life_years,
    outlier_scatters: float = _DEFAULT_SETTINGS.outlier_scatters,
    lull_days: float = _DEFAULT_SETTINGS.lull_days,
) -> DataFrame:
    """Predict daily sales per category from trend, seasonality and weekday over a four-week holdout period.

    Returns one row per category and holdout day, with the `actual` and `predicted` number of valid sales
    and the prior year's daily mean as a `baseline`. Trains on all earlier days, weighted according to
    `ForecastSettings`.
    """
    data = Inputs(spark, data_dir)
    settings = ForecastSettings(half_life_years, outlier_scatters, lull_days=lull_days)
    return daily_forecast.forecast_category_volume(
        filter_dated_valid_sales(data.sales), data.products, settings=settings
    )


def forecast_with_intervals(
    spark: SparkSession,
    data_dir: str,
    days: int = 365,
    coverage: float = 0.8,
    as_of: str | None = None,
    half_life_years: float = _DEFAULT_SETTINGS.half_life_years,
    outlier_scatters: float = _DEFAULT_SETTINGS.outlier_scatters,
    closure_odds: float = _DEFAULT_SETTINGS.closure_odds,
    lull_days: float = _DEFAULT_SETTINGS.lull_days,
) -> DataFrame:
    """Forecast long-range daily repriced revenue per store, with changepoints, holidays and prediction intervals.

    Returns one row per known store with sales and day after `as_of`. The forecast is `trend` * `season` *
    `open_probability`, and the interval from `lower` to `upper` aims to cover at least `coverage` of the
    days. `status` is open, doubtful, closed or no_revenue; the last two are forecast as 0. Trains on the
    full history, weighted according to `ForecastSettings`. If the input directory contains
    holidays.parquet, an effect is also fitted for each holiday it lists.
    """
    data = Inputs(spark, data_dir)
    settings = ForecastSettings(
        half_life_years, outlier_scatters, closure_odds, lull_days
    )
    priced_sales = build_priced_sales(data.sales, data.products)
    as_of_date = date.fromisoformat(as_of) if as_of else None
    return daily_forecast.forecast_store_revenue(
        priced_sales,
        data.stores,
        days,
        coverage,
        as_of=as_of_date,
        settings=settings,
        listed_holidays=data.holidays,
    )


@cleans_up_scratch
def _write_chain_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str, trend: bool
) -> DataFrame:
    outputs = Outputs(spark, output_dir)
    data = Inputs(spark, data_dir, outputs)
    monthly_df = monthly_revenue(build_priced_sales(data.sales, data.products))
    return cast_to_double(
        outputs.csv(name, forecast.forecast_chain_revenue(monthly_df, trend)),
        "forecast_revenue",
    )


def _repriced_monthly_store_revenue(data: Inputs) -> DataFrame:
    return monthly_revenue(
        build_priced_sales(data.sales.dropna(subset=_STORE_KEY), data.products),
        *_STORE_KEY,
    )


def _charged_monthly_store_revenue(data: Inputs) -> DataFrame:
    return monthly_store_revenue(data.sales).join(data.stores, _STORE_KEY, "left_semi")
