"""Model calendar effects on chain-wide daily sales: trend, month of year, day of week and holidays.

Spark aggregates sales to one total per date, and the model is fitted on the driver. Days are Unix epoch days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.operators.changing_trend import DAYS_PER_YEAR, ForecastSettings

# Fixed-date holidays as (month, day): New Year's Day, Christmas Eve and Day, New Year's Eve.
HOLIDAYS = ((1, 1), (12, 24), (12, 25), (12, 31))

# The ridge penalty keeps the coefficients of unobserved features, such as unseen months, at 0.
_REGULARIZATION_PENALTY = 2e-3
_DAYS_PER_WEEK = 7
# Prior standard deviation of a listed holiday's log effect.
_HOLIDAY_SCALE = 0.1


@dataclass(frozen=True)
class DailyTotals:
    """Chain-wide total and sale count for each trading day, sorted by day."""

    days: np.ndarray
    totals: np.ndarray
    sales: np.ndarray

    @staticmethod
    def of(daily_sales: DataFrame, total_col: str, count_col: str) -> DailyTotals:
        """Sum both columns by `date` and collect the result, whose size is bounded by the date range."""
        aggregated = daily_sales.groupBy(F.unix_date("date")).agg(
            F.sum(total_col), F.sum(count_col)
        )
        days, totals, counts = (
            np.array(sorted(aggregated.collect()), float).reshape(-1, 3).T
        )
        return DailyTotals(days.astype(np.int64), totals, counts)

    def through(self, last_day: int) -> DailyTotals:
        return DailyTotals(
            *(
                values[self.days <= last_day]
                for values in (self.days, self.totals, self.sales)
            )
        )

    def last_regular_day(self) -> int:
        """Return the last day whose gaps to the previous seven trading days are each within the 95th percentile.

        This ignores a few future-dated outliers. Returns 0 if there are no sales.
        """
        is_regular = np.ones(len(self.days), bool)
        for lag in range(1, min(_DAYS_PER_WEEK, len(self.days) - 1) + 1):
            gaps = self.days[lag:] - self.days[:-lag]
            is_regular[lag:] &= gaps <= np.quantile(gaps, 0.95, method="lower")
        return int(self.days[is_regular][-1]) if len(self.days) else 0


@dataclass(frozen=True)
class CalendarModel:
    """A weighted ridge regression of the chain's log daily total on calendar features."""

    last_day: int
    holidays: Sequence[tuple[int, int]]
    intercept: float
    yearly_growth: float
    effects: np.ndarray

    @staticmethod
    def learn(
        history: DailyTotals,
        settings: ForecastSettings,
        holidays: Sequence[tuple[int, int]] = HOLIDAYS,
    ) -> CalendarModel:
        """Fit on the full history with weights that decay exponentially with age. Empty history gives a flat model."""
        is_positive = history.totals > 0
        days, totals, base_weights = _zero_fill_gaps(
            history.days[is_positive], history.totals[is_positive], settings.lull_days
        )
        indicators = _build_indicator_features(days, holidays)
        if not len(days):
            return CalendarModel(0, holidays, 0.0, 0.0, np.zeros(indicators.shape[1]))
        # Add half an average sale to keep the log finite on zero-sales days and unbiased for small counts.
        log_totals = np.log(
            totals + totals.sum() / history.sales[is_positive].sum() / 2
        )
        last_day = int(days.max())
        years = (days - last_day) / DAYS_PER_YEAR
        design = np.column_stack([np.ones(len(days)), years, indicators])
        sample_weights = base_weights * 2 ** (years / settings.half_life_years)
        weighted = design.T * sample_weights / sample_weights.sum()
        penalty = np.diag([0.0] + [_REGULARIZATION_PENALTY] * (design.shape[1] - 1))
        intercept, growth, *effects = np.linalg.solve(
            weighted @ design + penalty, weighted @ log_totals
        )
        return CalendarModel(last_day, holidays, intercept, growth, np.array(effects))

    def season(self, days: np.ndarray) -> np.ndarray:
        """Return the multiplicative seasonal factor for each day, excluding trend."""
        return np.exp(_build_indicator_features(days, self.holidays) @ self.effects)

    def expected(self, days: np.ndarray) -> np.ndarray:
        """Predict the chain-wide total for each day."""
        return np.exp(self.log_expected(days))

    def log_expected(self, days: np.ndarray) -> np.ndarray:
        """Return the log of `expected`. Beyond the history, the trend is damped and flattens within about a year."""
        years = (days - self.last_day) / DAYS_PER_YEAR
        damped_years = np.where(years > 0, np.tanh(years), years)
        return (
            self.intercept
            + self.yearly_growth * damped_years
            + np.log(self.season(days))
        )


def estimate_holiday_effects(
    holidays: pd.DataFrame,
    region_shares: Mapping[str | None, float],
    history: DailyTotals,
    model: CalendarModel,
) -> pd.Series:
    """Estimate each holiday's log effect on sales in the stores it applies to, indexed by holiday name.

    `holidays` has day, name and region (null for chain-wide holidays); `region_shares` is each region's
    share of sales. Effects are estimated from the model's residuals on past occurrences of the holiday,
    then shrunk towards 0 according to the noise variance.
    """
    totals = pd.Series(history.totals, history.days)[history.totals > 0]
    residuals = np.log(totals) - model.log_expected(totals.index.to_numpy())
    residuals -= residuals.median()
    # The factor 1.4826 converts the median absolute deviation to a standard deviation estimate.
    noise_variance = max(1.4826 * residuals.abs().median(), 1e-3) ** 2
    sales_shares = (
        holidays["region"]
        .map(lambda region: 1.0 if pd.isna(region) else region_shares.get(region, 0.0))
        .astype(float)
    )
    occurrences = (
        holidays.assign(reach=sales_shares)
        .groupby(["name", "day"], as_index=False)["reach"]
        .sum()
    )
    coverage = occurrences["reach"].clip(upper=1) * occurrences["day"].isin(
        residuals.index
    )
    residual_sums = (
        (coverage * occurrences["day"].map(residuals))
        .groupby(occurrences["name"])
        .sum()
    )
    return (
        residual_sums
        / (
            (coverage**2).groupby(occurrences["name"]).sum()
            + noise_variance / _HOLIDAY_SCALE**2
        )
    ).fillna(0.0)


def _build_indicator_features(
    days: np.ndarray, holidays: Sequence[tuple[int, int]]
) -> np.ndarray:
    dates = days.astype("datetime64[D]")
    month_starts = dates.astype("datetime64[M]")
    months = month_starts.astype(np.int64) % 12 + 1
    day_of_month = (dates - month_starts).astype(np.int64) + 1
    masks = [days % _DAYS_PER_WEEK == weekday for weekday in range(_DAYS_PER_WEEK)] + [
        months == month for month in range(1, 13)
    ]
    masks += [(months == month) & (day_of_month == day) for month, day in holidays]
    return np.column_stack(masks).astype(float)


def _zero_fill_gaps(
    days: np.ndarray, totals: np.ndarray, gap_scale_days: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return days, totals and sample weights, with zero totals appended for gaps between trading days.

    Each gap is represented by its first week, so it adds at most seven rows. Longer gaps are more
    likely to be missing data than true zero sales, so they are down-weighted.
    """
    gap_lengths = np.diff(days) - 1
    gap_idx, offset = np.nonzero(np.arange(_DAYS_PER_WEEK) < gap_lengths[:, None])
    weights = (
        gap_lengths[gap_idx]
        / np.minimum(gap_lengths[gap_idx], _DAYS_PER_WEEK)
        / (1 + (gap_lengths[gap_idx] / gap_scale_days) ** 4)
    )
    return (
        np.append(days, days[gap_idx] + offset + 1),
        np.append(totals, np.zeros(len(gap_idx))),
        np.append(np.ones(len(days)), weights),
    )
