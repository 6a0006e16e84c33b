"""The trend of one store's daily revenue, and how unsure it is. Runs inside a task, on NumPy.

The trend is a line whose slope may change every quarter, with a ridge penalty on the changes, as in
Taylor and Letham, "Forecasting at Scale" (2018). Every day of history takes part. A day weighs less the
older it is, the likelier it is that the store was shut, and the further it lies from the trend.
"""

from __future__ import annotations

from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd

DAYS_PER_YEAR = 365.0
CHANGEPOINT_INTERVAL_DAYS = 91
# The size of slope change that is expected beforehand, per year, as a share of the store's usual revenue.
CHANGEPOINT_PRIOR_SCALE = 0.1
# The last slope fades over this many years, so that one odd quarter isn't extended for ever.
DAMPING_YEARS = 1.0

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-4


class ForecastSettings(NamedTuple):
    """What the daily forecasts assume.

    * `half_life_years`: a day this old counts half as much as today.
    * `outlier_scatters`: where the Huber loss turns from squared to linear. The unit is the
      season-adjusted residual that nine in ten days with sales stay within.
    * `closure_odds`: the odds, before seeing its length, that a run of days without sales is a closure.
    * `lull_days`: a run of this many days without a sale in the whole chain is as likely to be missing
      data as missing demand.
    """

    half_life_years: float = 4.0
    outlier_scatters: float = 4.0
    closure_odds: float = 1e-5
    lull_days: float = 14.0


def forecast_store_sales(
    sales: pd.DataFrame,
    calendar: pd.DataFrame,
    holidays: pd.DataFrame,
    coverage: float,
    settings: ForecastSettings,
) -> pd.DataFrame:
    """`project` a store's days with sales, set among the `calendar` of trading and coming days since its first.

    The season gains the `effect` of the `holidays` that are kept everywhere or in the store's region.
    """
    series = calendar[calendar["ahead"] >= sales["ahead"].min()].merge(
        sales[["ahead", "revenue"]], "left", "ahead"
    )
    kept = holidays[
        holidays["region"].isna() | (holidays["region"] == sales["region"].iloc[0])
    ]
    effects = kept.drop_duplicates(["ahead", "name"]).groupby("ahead")["effect"].sum()
    series["season"] *= np.exp(
        effects.reindex(series["ahead"], fill_value=0).to_numpy(float)
    )
    return forecast_series(
        series.fillna({"revenue": 0}).assign(store_id=sales["store_id"].iloc[0]),
        coverage,
        settings,
    )


def forecast_series(
    store: pd.DataFrame,
    coverage: float,
    settings: ForecastSettings = ForecastSettings(),
) -> pd.DataFrame:
    """The future rows (ahead > 0) of a series with a row for each day on which the chain traded.

    They gain the trend, forecast_revenue, its band, open_probability and a status: open, doubtful,
    closed, or no_revenue for a store that never had any. A store is closed once the band leaves out
    the chance that it is open; its trend is then what it would sell if it were.
    """
    store = store.sort_values("ahead")
    tail = (1 - coverage) / 2
    past = store[store["ahead"] <= 0]
    future = store[store["ahead"] > 0].drop(columns="revenue")
    days, revenue, season = (
        past[name].to_numpy(float) for name in ("ahead", "revenue", "season")
    )
    nothing = future.assign(
        trend=0.0, forecast_revenue=0.0, lower=0.0, upper=0.0, open_probability=0.0
    )
    if not (revenue > 0).any():
        return nothing.assign(status="no_revenue")

    was_open = _estimate_open_probabilities(revenue, settings.closure_odds)
    ages = np.maximum(days[revenue > 0][-1] - days, 0) / DAYS_PER_YEAR
    relevance = was_open * 0.5 ** (ages / settings.half_life_years)
    # Columns: the level today, the slope today, and how the slope differed before each change.
    changes = days[:0:-CHANGEPOINT_INTERVAL_DAYS][1:]
    design = np.column_stack(
        [
            np.ones_like(days),
            days / DAYS_PER_YEAR,
            np.minimum(days[:, None] - changes, 0) / DAYS_PER_YEAR,
        ]
    )
    weights, covariance, usual = _fit_huber_trend(
        design, revenue / season, relevance * season, settings.outlier_scatters
    )

    years = future["ahead"].to_numpy(float) / DAYS_PER_YEAR
    coming_season = future["season"].to_numpy()
    reach = np.column_stack(
        [np.ones_like(years), DAMPING_YEARS * (1 - np.exp(-years / DAMPING_YEARS))]
    )
    trend = np.maximum(reach @ weights[:2], 0)
    is_open = was_open[-1]
    if is_open < tail:
        return nothing.assign(trend=trend, open_probability=is_open, status="closed")
    forecast = trend * coming_season

    # The band joins the scatter of single days, the doubt about today's trend, and changes yet to come.
    fitted = np.maximum(design @ weights, 0.05 * usual) * season
    scatter = np.quantile(
        (revenue - fitted) / fitted**0.5,
        [tail, 1 - tail],
        weights=relevance,
        method="inverted_cdf",
    )
    low, high = scatter[:, None] * np.sqrt(forecast)
    to_come = (
        (CHANGEPOINT_PRIOR_SCALE * usual) ** 2
        * DAYS_PER_YEAR
        / CHANGEPOINT_INTERVAL_DAYS
        * years**3
        / 3
    )
    doubt = np.sqrt(
        np.maximum(((reach @ covariance[:2, :2]) * reach).sum(axis=1), 0) + to_come
    )
    drift = NormalDist().inv_cdf(1 - tail) * doubt * coming_season
    often_idle = is_open * np.average(revenue > 0, weights=relevance) <= 1 - tail
    return future.assign(
        trend=trend,
        forecast_revenue=is_open * forecast,
        lower=(
            0.0
            if often_idle
            else np.maximum(is_open * forecast - np.hypot(low, drift), 0)
        ),
        upper=forecast + np.hypot(np.maximum(high, 0), drift),
        open_probability=is_open,
        status="open" if is_open > 1 - tail else "doubtful",
    )


def _estimate_open_probabilities(
    revenue: np.ndarray, closure_odds: float
) -> np.ndarray:
    """For each day, the chance that the store was open.

    An open store's silence goes on through each further median gap with a chance of a half, so
    each doubles the odds that the silence is a closure. Before its first revenue, a store is shut.
    """
    sold = np.flatnonzero(revenue > 0)
    chances = np.zeros(len(revenue))
    gaps = np.diff(sold, append=len(revenue))
    log_odds = np.log(closure_odds) + np.log(2) * (gaps - 1) / np.median(gaps)
    chances[sold[0] :] = np.repeat(np.exp(-np.logaddexp(0, log_odds)), gaps)
    chances[sold] = 1
    return chances


def _fit_huber_trend(
    design: np.ndarray,
    adjusted: np.ndarray,
    relevance: np.ndarray,
    outlier_scatters: float,
) -> tuple[np.ndarray, np.ndarray, float]:
    """The trend's weights under the Huber loss, their covariance, and the usual revenue, by reweighted ridge fits."""
    sold = adjusted > 0
    typical = np.median(adjusted[sold])
    fitted = np.full(len(adjusted), typical * np.average(sold, weights=relevance))
    bend = outlier_scatters * max(
        np.quantile(np.abs(adjusted - fitted)[sold], 0.9), typical / 10
    )
    prior = np.diag([0.0, 4.0] + [CHANGEPOINT_PRIOR_SCALE**-2] * (design.shape[1] - 2))
    for _ in range(_MAX_ITERATIONS):
        trust = bend / np.maximum(np.abs(adjusted - fitted), bend)
        usual = np.average(np.abs(adjusted), weights=relevance * trust)
        noise = max(
            np.average((trust * (adjusted - fitted)) ** 2, weights=relevance),
            (usual / 100) ** 2,
        )
        weighted = design.T * (relevance * trust / noise)
        covariance = np.linalg.inv(weighted @ design + prior / usual**2)
        weights = covariance @ (weighted @ adjusted)
        fitted, earlier = design @ weights, fitted
        if (
            np.average(np.abs(fitted - earlier), weights=relevance)
            <= _CONVERGENCE_TOLERANCE * usual
        ):
            return weights, covariance, usual
    raise ArithmeticError(f"A store's trend didn't settle in {_MAX_ITERATIONS} passes")
