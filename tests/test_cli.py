"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from storeflow.cli import main
from storeflow.jobs import BATCH_JOBS, STREAM_JOBS
from storeflow.model import SALES
from tests.support import to_arrow_table, read_csv_lines, sale, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folder(tmp_path):
    sales = [sale(id, product_id=id, gross_amount=id) for id in (1, 2, 3)]
    products = [{"product_id": id, "price": 2} for id in (1, 2, 3)]
    return write_tables(tmp_path / "in", pos_transactions=sales, products=products)


@pytest.mark.parametrize(
    ("command", "jobs"), [("run", BATCH_JOBS), ("stream", STREAM_JOBS)]
)
def test_help_lists_every_job(capsys, command, jobs):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert set(jobs) <= set(capsys.readouterr().out.split())


def test_report_accepts_options_and_saves_output(folder, tmp_path):
    main(
        ["run", "top_products", folder, "--count", "2", "--save", str(tmp_path / "out")]
    )
    lines = read_csv_lines(tmp_path / "out" / "top_products")
    assert lines == ["product_id,product_name,category,revenue", "3,,,3.00", "2,,,2.00"]


def test_stream_reads_landing_dir_and_prints_result(folder, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(
        to_arrow_table(SALES.schema, [sale(1, quantity=4)]),
        landing_dir / "sales.parquet",
    )
    main(
        [
            "stream",
            "live_kpis_monthly",
            str(landing_dir),
            str(tmp_path / "house"),
            "--dimensions-dir",
            folder,
        ]
    )
    assert "|2024-01-01|1|8.00|0.0|1|" in capsys.readouterr().out.replace(" ", "")


def test_missing_input_exits_nonzero_with_one_line_error(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "revenue_by_month", str(tmp_path)])
    assert exc_info.value.code == 1
    assert (
        capsys.readouterr().err
        == f"storeflow: {tmp_path} has no transactions to read\n"
    )
