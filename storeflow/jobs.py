"""Registry of runnable jobs by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from storeflow.plans import (
    analysis,
    csv_feeds,
    customers,
    estimates,
    forecasts,
    loads,
    quality,
    reports,
    stock,
)
from storeflow.streaming.customers import CustomerUpdates
from storeflow.streaming.revenue import LateArrivals, StoreDailyRevenue
from storeflow.streaming.sales import (
    CleanSales,
    CustomerActivity,
    DistinctSales,
    MonthlyKpis,
)
from storeflow.streaming.stock import StockFileIngest, StockoutAlerts


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


BATCH_JOBS = _discover_jobs(
    loads, csv_feeds, quality, reports, stock, analysis, customers, forecasts, estimates
)
# Jobs whose only input is a loaded warehouse.
WAREHOUSE_JOBS = {"replay_quarantine": loads.replay_quarantine}

STREAM_JOBS = {
    job.name: job
    for job in (
        CleanSales,
        DistinctSales,
        MonthlyKpis,
        CustomerActivity,
        LateArrivals,
        StoreDailyRevenue,
        CustomerUpdates,
        StockFileIngest,
        StockoutAlerts,
    )
}
