"""Trend forecasts at chain, store and product level.

Sales are first aggregated to one row per series and month or week. Series length is bounded by the
date range, so windows and arrays over a series stay small regardless of sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.dates import (
    date_from_epoch_days,
    month_from_index,
    month_label,
    month_index,
)
from storeflow.functions.money import MONEY_TYPE, safe_divide
from storeflow.toolkit.scratch import materialize

LINEAR = "linear_regression"
NAIVE = "naive_mean_last3"
MIN_TREND_MONTHS = 6
NAIVE_MONTHS = 3
MIN_SEASONAL_MONTHS = 24

# Huber tuning constant, giving 95% efficiency relative to OLS on normally distributed errors.
HUBER_K = 1.345
_HUBER_MAX_ITERATIONS = 1000
_HUBER_TOLERANCE = 1e-11
# At this weight, even the largest 64-bit unit count contributes a negligible amount.
_NEGLIGIBLE_WEIGHT = 1e-40


def next_month(
    monthly: DataFrame, by: Sequence[str] = (), trend: bool = True
) -> DataFrame:
    """Return months, forecast_month, method and the unrounded `forecast` for each (month, revenue) series.

    Extrapolates the OLS trend given at least six months of history. With fewer, or with `trend`
    disabled, uses the mean of the last three. Months without sales are skipped, not zero-filled.
    """
    indexed = _with_time_index(monthly, by).withColumn("last_month", F.col("month"))
    return _extrapolate(indexed, by, "revenue", trend)


def forecast_chain_revenue(monthly: DataFrame, trend: bool = True) -> DataFrame:
    """Return the chain-wide `next_month` forecast, rounded to the cent. Empty input returns no rows."""
    revenue = F.bround("forecast", 2).cast(MONEY_TYPE).alias("forecast_revenue")
    return next_month(monthly, trend=trend).select("forecast_month", "method", revenue)


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """Return monthly revenue followed by the forecast, for charting. `is_last_actual` flags the last historical month."""
    history = _with_time_index(monthly, by=()).select(
        "month",
        F.lit("Historical").alias("kind"),
        "revenue",
        (F.col("t") == F.col("n") - 1).alias("is_last_actual"),
    )
    forecast = next_month(monthly).select(
        F.add_months("last_month", 1).alias("month"),
        F.lit("Forecast").alias("kind"),
        F.bround("forecast", 2).cast(MONEY_TYPE).alias("revenue"),
        F.lit(False).alias("is_last_actual"),
    )
    return history.unionByName(forecast).orderBy("month")


def backtest(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each method's one-step-ahead forecast and absolute error for months with at least six prior months."""
    series_window = Window.partitionBy(*by).orderBy("month")
    prior_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    t, revenue = F.col("t"), F.col("revenue")
    forecasts = _with_time_index(monthly, by).select(
        *by,
        "month",
        "t",
        revenue.cast("double").alias("actual"),
        _predict_next_ols(
            t, F.sum(revenue).over(prior_window), F.sum(t * revenue).over(prior_window)
        ).alias("linear_forecast"),
        safe_divide(
            F.sum(revenue).over(series_window.rowsBetween(-NAIVE_MONTHS, -1)),
            F.lit(NAIVE_MONTHS),
        ).alias("naive_forecast"),
    )
    errors = {
        f"{method}_error": F.abs(F.col(f"{method}_forecast") - F.col("actual"))
        for method in ("linear", "naive")
    }
    return forecasts.filter(t >= MIN_TREND_MONTHS).drop("t").withColumns(errors)


def compute_backtest_accuracy(
    backtest_results: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each method's mean absolute error and bias per `backtest` series. Positive bias means over-forecasting."""
    methods = ("linear", "naive")
    return backtest_results.groupBy(*by).agg(
        F.count("*").alias("months_tested"),
        F.avg("actual").alias("mean_actual"),
        *(F.avg(f"{method}_error").alias(f"{method}_error") for method in methods),
        *(
            F.avg(F.col(f"{method}_forecast") - F.col("actual")).alias(f"{method}_bias")
            for method in methods
        ),
    )


def forecast_product_units(valid_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Forecast next month's units for each known product in the dated, valid sales.

    Months without sales count as 0. They contribute nothing to the regression sums, so no
    zero-filled rows are needed.
    """
    month = month_index("transaction_date").alias("number")
    monthly = materialize(
        valid_sales.groupBy("product_id", month).agg(
            F.sum("quantity").cast(MONEY_TYPE).alias("units")
        )
    )
    last_index = F.lit(monthly.agg(F.max("number")).first()[0]).cast("int")
    first_index = F.min("number").over(Window.partitionBy("product_id"))
    indexed = monthly.join(products, "product_id", "left_semi").withColumns(
        {
            "t": F.col("number") - first_index,
            "n": last_index - first_index + 1,
            "last_month": month_from_index(last_index),
        }
    )
    units = F.greatest("forecast", F.lit(0.0)).alias("forecast_units")
    return _extrapolate(indexed, ["product_id"], "units").select(
        "product_id", "months", "forecast_month", "method", units
    )


def seasonal(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Forecast twelve months ahead using OLS with a shared trend and an intercept per calendar month.

    Each series is zero-filled from its first month to the latest month across all series. The slope
    is estimated from the variation within each calendar month, and the intercepts are derived from it.
    """
    monthly = materialize(
        monthly.select(*by, month_index("month").alias("number"), "revenue")
    )
    last_index = F.lit(monthly.agg(F.max("number")).first()[0]).cast("int")
    gap_end = F.coalesce(
        F.lead("number").over(Window.partitionBy(*by).orderBy("number")) - 1, last_index
    )
    filled = monthly.withColumn("gap_end", gap_end).select(
        *by,
        "number",
        "revenue",
        F.explode(F.sequence("number", "gap_end")).alias("month"),
    )
    t = F.col("month") - last_index
    y = F.when(
        F.col("month") == F.col("number"), F.col("revenue").cast("double")
    ).otherwise(0.0)
    seasonal_stats = filled.groupBy(*by, (F.pmod(t - 1, 12) + 1).alias("ahead")).agg(
        F.count("*").alias("years"),
        F.avg(t).alias("mean_t"),
        F.avg(y).alias("mean_y"),
        (F.covar_pop(t, y) * F.count("*")).alias("sxy"),
        (F.var_pop(t) * F.count("*")).alias("sxx"),
    )
    series_window = Window.partitionBy(*by)
    slope = safe_divide(
        F.sum("sxy").over(series_window), F.sum("sxx").over(series_window)
    )
    fitted = seasonal_stats.withColumns(
        {"monthly_trend": slope, "months": F.sum("years").over(series_window)}
    )
    forecast = F.col("mean_y") + F.col("monthly_trend") * (
        F.col("ahead") - F.col("mean_t")
    )
    return fitted.filter(F.col("months") >= MIN_SEASONAL_MONTHS).select(
        *by,
        month_from_index(last_index + F.col("ahead")).alias("month"),
        forecast.alias("forecast_revenue"),
        "monthly_trend",
    )


def robust_trend(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Forecast next month with both OLS and outlier-robust Huber regression.

    The Huber model is fitted to the OLS residuals by iteratively reweighted least squares (IRLS),
    with its threshold fixed at 1.345 times the RMSE. Time is centred to keep the sums small.
    """
    series_window = Window.partitionBy(*by)
    x = F.col("t") - (F.col("n") - 1) / 2
    y = F.col("revenue").cast("double")
    points = (
        _with_time_index(monthly, by)
        .filter(F.col("n") >= MIN_TREND_MONTHS)
        .withColumns({"x": x, "y": y})
    )
    fitted = points.withColumns(
        {
            "level": F.avg("y").over(series_window),
            "slope": F.regr_slope("y", "x").over(series_window),
        }
    )
    residual = F.col("y") - F.col("level") - F.col("slope") * F.col("x")
    next_x = (F.count("*") + 1) / 2
    ols_fits = fitted.groupBy(*by).agg(
        F.count("*").cast("int").alias("months"),
        next_x.alias("next_x"),
        (F.max("level") + F.max("slope") * next_x).alias("linear_forecast"),
        (HUBER_K * F.sqrt(F.avg(residual * residual))).alias("threshold"),
        F.sort_array(F.collect_list(F.struct("x", residual.alias("y")))).alias(
            "residuals"
        ),
    )
    robust_forecast = F.col("linear_forecast") + _predict_huber(
        F.col("residuals"), F.col("threshold"), F.col("next_x")
    )
    return ols_fits.select(
        *by, "months", "linear_forecast", robust_forecast.alias("robust_forecast")
    )


def forecast_holt_demand(
    valid_sales: DataFrame, products: DataFrame, alpha: float = 0.3, beta: float = 0.1
) -> DataFrame:
    """Forecast next week's units for each known product using Holt's linear exponential smoothing.

    Weeks are counted back from the last sale. The recurrence is linear, so the final level and trend
    are weighted sums of the weekly units, with weights that depend only on a week's age. This replaces
    a loop over every product's weeks, including empty ones, with one aggregation over weeks with sales.
    """
    first_day, last_day = valid_sales.agg(
        F.unix_date(F.min("transaction_date")), F.unix_date(F.max("transaction_date"))
    ).first()
    max_age = (last_day - first_day) // 7 if last_day is not None else 0
    smoothing_weights = _holt_weights((alpha, alpha * beta), max_age, alpha, beta)
    # The first week initialises the level directly, without smoothing.
    initial_weights = _holt_weights((1.0, 0.0), max_age, alpha, beta)
    age = (
        F.floor(F.datediff(date_from_epoch_days(last_day), "transaction_date") / 7)
        .cast("int")
        .alias("age")
    )
    weekly = valid_sales.groupBy("product_id", age).agg(
        F.sum("quantity").alias("units")
    )

    def compute_component(index: int) -> Column:
        smoothing = smoothing_weights[index]
        initial = initial_weights[index]
        first_week_age = F.max("age")
        weighted_sum = F.sum(F.col("units") * _weight_at(smoothing, F.col("age")))
        return weighted_sum + F.max_by("units", "age") * (
            _weight_at(initial, first_week_age) - _weight_at(smoothing, first_week_age)
        )

    smoothed = weekly.groupBy("product_id").agg(
        (F.max("age") + 1).alias("weeks"),
        compute_component(0).alias("level"),
        compute_component(1).alias("trend"),
    )
    forecast = F.greatest(F.col("level") + F.col("trend"), F.lit(0.0))
    return smoothed.join(products, "product_id", "left_semi").withColumn(
        "forecast_units", forecast
    )


def _with_time_index(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a time index t, from 0 to n - 1, over the n observed months of each series."""
    series = monthly.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("month", "revenue"))).alias("months")
    )
    indexed = series.select(
        *by, F.size("months").alias("n"), F.posexplode("months").alias("t", "observed")
    )
    return indexed.select(*by, "n", "t", "observed.*")


def _extrapolate(
    indexed: DataFrame, by: Sequence[str], value_col: str, trend: bool = True
) -> DataFrame:
    """Forecast each series' next value from rows with t, n and last_month. Missing periods count as 0."""
    t, y, n = F.col("t"), F.col(value_col), F.max("n")
    recent_sum = F.coalesce(F.sum(F.when(t >= F.col("n") - NAIVE_MONTHS, y)), F.lit(0))
    use_linear = (n >= MIN_TREND_MONTHS) & F.lit(trend)
    forecast = F.when(
        use_linear, _predict_next_ols(n, F.sum(y), F.sum(t * y))
    ).otherwise(safe_divide(recent_sum, F.least(n, F.lit(NAIVE_MONTHS))))
    forecasts = indexed.groupBy(*by).agg(
        n.cast("int").alias("months"),
        F.max("last_month").alias("last_month"),
        month_label(F.add_months(F.max("last_month"), 1)).alias("forecast_month"),
        F.when(use_linear, LINEAR).otherwise(NAIVE).alias("method"),
        forecast.alias("forecast"),
    )
    return forecasts.filter(F.col("months").isNotNull())


def _predict_next_ols(n: Column, sum_y: Column, sum_ty: Column) -> Column:
    """Predict y at t = n from an OLS fit over t = 0 to n - 1, using exact sums and a single division."""
    return safe_divide(sum_ty * 6 - sum_y * 2 * (n - 1), n.cast("bigint") * (n - 1))


def _predict_huber(points: Column, threshold: Column, x: Column) -> Column:
    """Fit a Huber regression to an array of (x, y) points and return its prediction at `x`."""

    def make_state(intercept: Column, slope: Column, delta: Column) -> Column:
        return F.struct(
            intercept.alias("level"), slope.alias("slope"), delta.alias("moved")
        )

    def run_irls_step(state: Column) -> Column:
        def accumulate(sums: Column, point: Column) -> Column:
            abs_residual = F.abs(
                point["y"] - state["level"] - state["slope"] * point["x"]
            )
            weight = F.when(abs_residual <= threshold, 1.0).otherwise(
                threshold / abs_residual
            )
            terms = F.array(
                F.lit(1.0),
                point["x"],
                point["y"],
                point["x"] * point["x"],
                point["x"] * point["y"],
            )
            return F.zip_with(sums, terms, lambda acc, term: acc + weight * term)

        def solve(sums: Column) -> Column:
            w, wx, wy, wxx, wxy = (sums[index] for index in range(5))
            slope = (w * wxy - wx * wy) / (w * wxx - wx * wx)
            intercept = (wy - slope * wx) / w
            return make_state(
                intercept,
                slope,
                F.abs(intercept - state["level"]) + F.abs(slope - state["slope"]) * x,
            )

        return F.aggregate(points, F.array_repeat(F.lit(0.0), 5), accumulate, solve)

    def has_converged(state: Column) -> Column:
        return state["moved"] <= threshold * _HUBER_TOLERANCE

    convergence_error = F.raise_error(
        f"A robust trend didn't settle in {_HUBER_MAX_ITERATIONS} passes"
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _HUBER_MAX_ITERATIONS),
        make_state(F.lit(0.0), F.lit(0.0), threshold),
        lambda state, _: F.when(has_converged(state), state).otherwise(
            run_irls_step(state)
        ),
        lambda state: F.when(~has_converged(state), convergence_error).otherwise(
            state["level"] + state["slope"] * x
        ),
    )


def _holt_weights(
    initial_state: tuple[float, float], weeks: int, alpha: float, beta: float
) -> list[Column]:
    """Return level and trend arrays for 0 to `weeks` weeks of decay without sales, truncated once negligible."""
    states = [initial_state]
    while len(states) <= weeks and max(map(abs, states[-1])) > _NEGLIGIBLE_WEIGHT:
        level, trend = states[-1]
        next_level = (1 - alpha) * (level + trend)
        states.append((next_level, beta * (next_level - level) + (1 - beta) * trend))
    # Serialise each array as a string so it takes one JVM call instead of one per element.
    return [
        F.split(F.lit(",".join(map(repr, component))), ",").cast("array<double>")
        for component in zip(*states)
    ]


def _weight_at(weights: Column, age: Column) -> Column:
    return F.coalesce(F.get(weights, age), F.lit(0.0))
