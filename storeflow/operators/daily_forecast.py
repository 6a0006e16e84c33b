"""Daily forecasts per category and per store.

Daily sales for a single store or category are too sparse to estimate seasonality, so calendar effects
are learned from the whole chain and only series-specific components are fitted per series.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.errors import InvalidInputError
from storeflow.functions.dates import date_from_epoch_days
from storeflow.functions.money import safe_divide, sum_cents_as_money
from storeflow.operators import changing_trend
from storeflow.operators.changing_trend import ForecastSettings
from storeflow.operators.trading_calendar import (
    HOLIDAYS,
    CalendarModel,
    DailyTotals,
    estimate_holiday_effects,
)
from storeflow.session import shuffle_partitions
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import materialize

log = logging.getLogger(__name__)

BASELINE_DAYS = 364

# Shrinkage prior: a category's own seasonality gets 50% weight at this many sales in a calendar month.
_SEASON_PRIOR_ROWS = 50
# The holiday calendar is sent to every task, so reject one that is unrealistically large.
_MAX_HOLIDAYS = 1_000_000

# Pickle the trend module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(changing_trend)


def forecast_category_volume(
    valid_sales: DataFrame,
    products: DataFrame,
    holdout_days: int = 28,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Predict each category's daily sale count for the last `holdout_days`, training on the earlier days.

    The prediction is the chain's expected volume, times the category's share over the last year, times
    its monthly seasonal index. The output includes the actual count and a flat one-year baseline.
    """
    category_sales = join_dimension(
        valid_sales,
        products.select("product_id", "category").dropna(),
        "product_id",
        "inner",
    )
    daily = materialize(
        category_sales.groupBy(
            "category", F.col("transaction_date").alias("date")
        ).count()
    )
    totals = DailyTotals.of(daily, "count", "count")
    first_day, cutoff = (
        (int(totals.days[0]), int(totals.days[-1]) - holdout_days)
        if len(totals.days)
        else (0, 0)
    )
    history = totals.through(cutoff)
    date = F.col("date")
    calendar = CalendarModel.learn(history, settings)
    weighted_daily = daily.withColumn(
        "weight", F.col("count") * _huber_weight_by_date(history, calendar, settings)
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    age = F.datediff(date_from_epoch_days(cutoff), date)
    month = F.month(date) - 1
    in_last_year = age.between(0, BASELINE_DAYS - 1)
    total_weight = sum_if("weight", age >= 0).alias("ever")
    monthly_weights = F.array(
        *(sum_if("weight", (age >= 0) & (month == index)) for index in range(12))
    ).alias("by_month")
    category_stats = weighted_daily.groupBy("category").agg(
        F.max(age).alias("oldest"),
        total_weight,
        monthly_weights,
        sum_if("weight", in_last_year).alias("lately"),
        (sum_if("count", in_last_year) / BASELINE_DAYS).alias("baseline"),
        F.array(
            *(sum_if("count", age == -ahead) for ahead in range(1, holdout_days + 1))
        ).alias("actuals"),
    )
    expected_last_year = float(
        calendar.expected(
            np.arange(max(first_day, cutoff - BASELINE_DAYS + 1), cutoff + 1)
        ).sum()
    )
    expected = F.get(
        F.lit(calendar.expected(cutoff + np.arange(1, holdout_days + 1)).tolist()),
        F.col("ahead"),
    )
    chain_stats = weighted_daily.agg(total_weight, monthly_weights).first()

    expected_month_weight = safe_divide(F.col("ever"), F.lit(chain_stats.ever)) * F.get(
        F.lit(chain_stats.by_month).cast("array<double>"), month
    )
    seasonal_index = (F.get("by_month", month) + _SEASON_PRIOR_ROWS) / (
        expected_month_weight + _SEASON_PRIOR_ROWS
    )
    predicted = (
        expected
        * safe_divide(F.col("lately"), F.lit(expected_last_year))
        * seasonal_index
    )
    holdout = category_stats.where(F.col("oldest") >= 0).select(
        "*", F.posexplode("actuals").alias("ahead", "actual")
    )
    return holdout.withColumn(
        "date", F.date_add(date_from_epoch_days(cutoff), F.col("ahead") + 1)
    ).select("category", "date", "actual", "baseline", predicted.alias("predicted"))


def forecast_store_revenue(
    priced_sales: DataFrame,
    stores: DataFrame,
    horizon: int = 365,
    coverage: float = 0.8,
    holidays: Sequence[tuple[int, int]] = HOLIDAYS,
    as_of: datetime.date | None = None,
    settings: ForecastSettings = ForecastSettings(),
    listed_holidays: DataFrame | None = None,
) -> DataFrame:
    """Forecast each known store's daily repriced revenue for `horizon` days, with a `coverage` prediction interval.

    History ends on `as_of`, by default the last day of regular trading; later sales are excluded from
    training. The forecast is the store's piecewise linear trend times the chain's seasonality.
    `listed_holidays`, with date, name and region, adds movable or regional holidays.
    A store's series has at most one row per date, so each is fitted in one task.
    """
    store_totals = priced_sales.groupBy(
        "store_id", F.col("transaction_date").alias("date")
    ).agg(
        sum_cents_as_money("cents").cast("double").alias("revenue"),
        F.count("*").alias("sales"),
    )
    daily = materialize(
        store_totals.join(
            stores.groupBy("store_id").agg(F.max("region").alias("region")), "store_id"
        )
    )
    totals = DailyTotals.of(daily, "revenue", "sales")
    cutoff = (
        totals.last_regular_day()
        if as_of is None
        else (as_of - datetime.date(1970, 1, 1)).days
    )
    if sales_after_cutoff := int(totals.sales[totals.days > cutoff].sum()):
        log.warning(
            "%d sales are dated after %s, where the history ends",
            sales_after_cutoff,
            np.datetime64(cutoff, "D"),
        )
    history = totals.through(cutoff)
    days = np.append(history.days, cutoff + np.arange(1, horizon + 1))
    calendar = CalendarModel.learn(history, settings, holidays)
    seasonality = pd.DataFrame(
        {"ahead": days - cutoff, "season": calendar.season(days)}
    )
    store_history = (
        daily.withColumn("ahead", F.datediff("date", date_from_epoch_days(cutoff)))
        .where("ahead <= 0")
        .drop("date")
    )
    holidays_pdf = _collect_holidays(listed_holidays)
    sales_by_region = (
        store_history.groupBy("region").sum("sales").collect()
        if holidays_pdf["region"].notna().any()
        else []
    )
    region_shares = {
        region: sales / history.sales.sum() for region, sales in sales_by_region
    }
    effects = estimate_holiday_effects(holidays_pdf, region_shares, history, calendar)
    holidays_pdf = holidays_pdf.assign(
        ahead=holidays_pdf["day"] - cutoff, effect=holidays_pdf["name"].map(effects)
    )

    # Fitting is expensive relative to the data size, so set the partition count explicitly.
    by_store = store_history.repartition(
        shuffle_partitions(daily.sparkSession), "store_id"
    ).groupBy("store_id")
    forecast_store = changing_trend.forecast_store_sales
    forecast = by_store.applyInPandas(
        lambda store_pdf: forecast_store(
            store_pdf, seasonality, holidays_pdf, coverage, settings
        ),
        "store_id bigint, ahead int, forecast_revenue double, lower double, upper double, trend double, "
        "season double, status string, open_probability double",
    )
    return forecast.select(
        "store_id",
        F.date_add(date_from_epoch_days(cutoff), "ahead").alias("date"),
        *forecast.columns[2:],
    )


def _collect_holidays(holidays: DataFrame | None) -> pd.DataFrame:
    """Collect the distinct dated holidays as day, name and region. Unnamed holidays are treated as one-off events."""
    rows = []
    if holidays is not None:
        dated = holidays.dropna(subset=["date"]).selectExpr(
            "unix_date(date)", "coalesce(name, string(date))", "region"
        )
        if len(rows := dated.distinct().take(_MAX_HOLIDAYS + 1)) > _MAX_HOLIDAYS:
            raise InvalidInputError(
                f"The holiday calendar has more than {_MAX_HOLIDAYS} entries"
            )
    return pd.DataFrame(rows, columns=["day", "name", "region"]).astype(
        {"day": np.int64}
    )


def _huber_weight_by_date(
    history: DailyTotals, calendar: CalendarModel, settings: ForecastSettings
) -> Column:
    """Return a Huber weight per `date` from its calendar model residual, downweighting outliers such as bulk resends."""
    if not len(history.days):
        return F.lit(1.0)
    # The trend can overflow far from the most recent days; such a day just gets a relative residual of 1.
    with np.errstate(over="ignore"):
        residuals = np.abs(
            (history.totals + 1) / (calendar.expected(history.days) + 1) - 1
        )
    huber_threshold = settings.outlier_scatters * max(np.quantile(residuals, 0.9), 0.1)
    is_outlier = residuals > huber_threshold
    weights = F.map_from_arrays(
        F.lit(history.days[is_outlier].tolist()).cast("array<int>"),
        F.lit((huber_threshold / residuals[is_outlier]).tolist()).cast("array<double>"),
    )
    return F.coalesce(F.try_element_at(weights, F.unix_date("date")), F.lit(1.0))
