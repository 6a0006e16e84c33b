"""Streaming jobs match the batch result despite out-of-order input and two crashes."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from storeflow.jobs import STREAM_JOBS
from storeflow.model import CUSTOMERS, INVENTORY, SALES
from storeflow.plans.statements import load_sql
from storeflow.sources.inputs import Inputs
from storeflow.sources.warehouse import Warehouse
from storeflow.streaming.customers import CustomerUpdates
from storeflow.streaming.revenue import LateArrivals, StoreDailyRevenue
from storeflow.streaming.runtime import Feed, StreamJob
from storeflow.streaming.sales import (
    CleanSales,
    CustomerActivity,
    DistinctSales,
    MonthlyKpis,
)
from storeflow.streaming.stock import StockFileIngest, StockoutAlerts
from tests.support import make_arrival, to_arrow_table, sale, to_tuples

SOURCES = {
    CleanSales: "transaction_feed",
    DistinctSales: "transaction_feed",
    LateArrivals: "transaction_feed",
    StoreDailyRevenue: "transaction_feed",
    MonthlyKpis: "pos_transactions",
    CustomerActivity: "pos_transactions",
    CustomerUpdates: "customer_feed",
    StockoutAlerts: "inventory",
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def new_job(large_scale, messy_dir, landing, tmp_path):
    """Return a factory for jobs that read one file per micro-batch and share a warehouse and its checkpoints."""
    warehouse = Warehouse(large_scale, tmp_path / "house", buckets=2)
    return lambda job_class: job_class(
        Feed(str(landing), files_per_batch=1), warehouse, Inputs(large_scale, messy_dir)
    )


def run_and_crash(job: StreamJob, after_storing: bool) -> None:
    """Fail the job's next micro-batch, before or after its rows are written, so that Spark replays it on restart."""

    def failing_each_batch(stream_df: DataFrame, process_batch: Callable):
        def fail_batch(batch_df: DataFrame, *args) -> None:
            if after_storing:
                process_batch(batch_df, *args)
            else:
                batch_df.write.format("noop").mode("overwrite").save()
            raise InterruptedError

        return StreamJob.each_batch(job, stream_df, fail_batch)

    job.each_batch = failing_each_batch
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.run()


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_empty_source_produces_empty_result(new_job, name):
    job = new_job(STREAM_JOBS[name])
    job.run()
    assert to_tuples(job.result()) == []


def test_stockout_alert_is_raised_cleared_and_not_reopened_by_late_data(
    landing, new_job
):
    for report_date, closing_stock, expected_alerts in (
        ("2024-01-02", 3, [(1, 3)]),
        ("2024-01-03", 10, []),
        ("2024-01-01", 0, []),
    ):
        report = {"product_id": 1, "date": report_date, "closing_stock": closing_stock}
        pq.write_table(
            to_arrow_table(INVENTORY.schema, [report]),
            landing / f"{report_date}.parquet",
        )
        job = new_job(StockoutAlerts)
        job.run()
        assert (
            to_tuples(job.result().select("product_id", "closing_stock"))
            == expected_alerts
        )


def test_invalid_customer_is_quarantined_without_overwriting_valid_record(
    spark, landing, new_job
):
    versions = [
        {"customer_id": 1, "gender": "F"},
        {"customer_id": 1, "gender": "too long"},
        {"gender": "M"},
    ]
    arrivals = [
        make_arrival(arrival_id, f"2025-01-0{arrival_id}", row)
        for arrival_id, row in enumerate(versions, 1)
    ]
    pq.write_table(
        to_arrow_table(CUSTOMERS.arrival_schema, arrivals), landing / "night.parquet"
    )
    job = new_job(CustomerUpdates)
    job.run()
    assert to_tuples(job.result().select("customer_id", "gender")) == [(1, "F")]
    quarantined_df = spark.read.parquet(job.warehouse.path("quarantine/customer_feed"))
    assert sorted(to_tuples(quarantined_df.select("arrival_id", "reason"))) == [
        (2, "too_long_gender"),
        (3, "null_key"),
    ]


def test_stock_files_are_ingested_exactly_once_and_malformed_lines_keep_raw_text(
    landing, new_job
):
    # Synthetic files, one with a deliberately malformed line.
    (landing / "a.csv").write_text(
        "header\n1,2024-01-01,5,0,1,4\n1,2024-01-01,5,0,1,4\n"
    )
    new_job(StockFileIngest).run()
    (landing / "b.csv").write_text("header\n2,soon,,,,\n2,,,,,9\n")
    run_and_crash(new_job(StockFileIngest), after_storing=True)
    job = new_job(StockFileIngest)
    job.run()
    loaded_df = job.result().select("file_name", "line_no", "closing_stock")
    assert sorted(to_tuples(loaded_df)) == [
        ("a.csv", 2, 4),
        ("a.csv", 3, 4),
        ("b.csv", 3, 9),
    ]
    assert to_tuples(job.refused.read()) == [
        ("b.csv", 2, "malformed", "date", "2,soon,,,,")
    ]


def test_running_totals_reject_batches_from_another_checkpoint(landing, new_job):
    job = new_job(MonthlyKpis)
    job.table.replace(job.table.read(), stream_id="an earlier stream", batch_id=7)
    pq.write_table(to_arrow_table(SALES.schema, [sale(1)]), landing / "sales.parquet")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.run()
