"""Tests for the output files written by the report and analysis jobs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storeflow.model import DIMENSIONS
from storeflow.plans import loads, reports
from storeflow.plans.statements import load_sql
from tests.support import (
    assert_tables_equal,
    data_dir,
    query_duckdb,
    sale,
    to_tuples,
    write_tables,
)

PRICED_PRODUCTS = [{"product_id": 1, "price": 10}]
THREE_MONTHS_OF_SALES = [
    sale(id, date(2024, id, 15), customer_id=id, quantity=id) for id in (1, 2, 3)
]

pytestmark = pytest.mark.filterwarnings("ignore::storeflow.errors.RepeatedEdgesWarning")


def read_in_file_order(directory: Path) -> pa.Table:
    return pa.concat_tables(
        pq.read_table(path) for path in sorted(directory.glob("*.parquet"))
    )


def test_all_reports_overwrite_previous_run_with_complete_sorted_output(
    spark, large_scale, messy_dir, tmp_path
):
    reports.warehouse_reports_run(spark, data_dir("sf0.001"), str(tmp_path))
    reports.warehouse_reports_run(large_scale, messy_dir, str(tmp_path))
    for report_name in reports.CONTROL_COLUMNS:
        assert_tables_equal(
            read_in_file_order(tmp_path / report_name),
            query_duckdb(messy_dir, load_sql(report_name)),
            ordered=True,
        )


def test_nightly_run_reports_only_on_loaded_rows(spark, tmp_path):
    dimension_rows = {table.delivery: [{table.key[0]: 1}] for table in DIMENSIONS}
    input_dir = write_tables(
        tmp_path / "in",
        pos_transactions=[sale(1), sale(1), sale(2, store_id=9)],
        **dimension_rows,
    )
    loads.load_and_report_run(
        spark, input_dir, str(tmp_path / "house"), str(tmp_path / "out")
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(
        reports.CONTROL_COLUMNS
    )
    assert to_tuples(read_in_file_order(tmp_path / "out" / "revenue_by_month")) == [
        (date(2024, 1, 1), 10)
    ]
