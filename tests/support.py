"""Test helpers for locating data, querying it with DuckDB, building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from storeflow.model import CUSTOMERS, SALES, TABLES
from storeflow.sources.csv_files import ARCHIVE_SCHEMA

SCHEMAS = {
    **{name: table.schema for table in TABLES for name in (table.name, table.delivery)},
    "transaction_feed": SALES.arrival_schema,
    "customer_feed": CUSTOMERS.arrival_schema,
    "csv_lines": ARCHIVE_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (5, 10, 12, 38)
    },
}

Rows = Iterable[Sequence | dict]


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def query_duckdb(input_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each input table in `input_dir` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.is_file():
                connection.sql(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def sale(
    transaction_id: int | None, day: str | date | None = "2024-01-15", **other
) -> dict:
    """Build a valid sale of one unit of product 1 to customer 1 in store 1, with overrides from `other`."""
    defaults = {
        "customer_id": 1,
        "store_id": 1,
        "product_id": 1,
        "quantity": 1,
        "discount_pct": 0,
        "gross_amount": 10,
    }
    return {
        "transaction_id": transaction_id,
        "transaction_date": day,
        "payment_method": "cash",
        **defaults,
        **other,
    }


def make_arrival(arrival_id: int, received_at: str, row: dict) -> dict:
    return {"arrival_id": arrival_id, "received_at": received_at, **row}


def to_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null; dates and decimals may be strings."""
    dtypes = dict(column.split(" ") for column in schema.split(", "))
    records = [row if isinstance(row, dict) else dict(zip(dtypes, row)) for row in rows]
    values = {
        name: [_coerce_value(record.get(name), dtype) for record in records]
        for name, dtype in dtypes.items()
    }
    return pa.table(
        {
            name: pa.array(values[name], _ARROW_TYPES[dtype])
            for name, dtype in dtypes.items()
        }
    )


def write_tables(input_dir: Path, **tables: Rows) -> str:
    """Write every input table to `input_dir` as Parquet and return the path. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])),
            input_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(input_dir)


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(to_tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows)


def read_task_metrics(
    spark: SparkSession, event_log_dir: Path, tag: str
) -> dict[str, list[list[dict]]]:
    """Read task metrics from the event log, grouped by the value of the local property `tag`, then by stage."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    stages_by_tag = defaultdict(set)
    metrics_by_stage = defaultdict(list)
    with next(event_log_dir.glob("[!.]*")).open() as log:
        for line in log:
            if (
                line.startswith('{"Event":"SparkListenerJobStart"')
                and tag in line
                and line.endswith("\n")
            ):
                event = json.loads(line)
                stages_by_tag[event["Properties"].get(tag)].update(event["Stage IDs"])
            elif (
                stages_by_tag
                and line.startswith('{"Event":"SparkListenerTaskEnd"')
                and line.endswith("\n")
            ):
                if "Task Metrics" in (event := json.loads(line)):
                    metrics_by_stage[event["Stage ID"]].append(event["Task Metrics"])
    return {
        value: [metrics_by_stage[stage_id] for stage_id in sorted(ids)]
        for value, ids in stages_by_tag.items()
    }


@contextmanager
def tag_jobs(spark: SparkSession, tag: str, value: str) -> Iterator[None]:
    """Tag the Spark jobs started in this context so that `read_task_metrics` can find them."""
    spark.sparkContext.setLocalProperty(tag, value)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(tag, None)


def read_csv_lines(dataset_dir: Path) -> list[str]:
    """Read a CSV dataset as a list of lines: the header, then the rows of each part file in order."""
    parts = [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(dataset_dir.glob("*.csv"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that columns and rows match, comparing doubles within a tolerance and other values exactly."""
    column_names = [
        table.columns if isinstance(table, DataFrame) else table.column_names
        for table in (actual, expected)
    ]
    assert (
        column_names[0] == column_names[1]
    ), f"columns {column_names[0]} should be {column_names[1]}"
    actual_rows = to_tuples(actual)
    expected_rows = to_tuples(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _coerce_value(value: object, dtype: str) -> object:
    if value is None or not isinstance(value, (str, int)):
        return value
    if dtype.startswith("decimal"):
        return Decimal(value)
    return {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        dtype, lambda x: x
    )(value)


def _sort_key(row: tuple) -> list:
    """Build a sort key with exact values before doubles, so that floating-point error can't reorder the rows."""
    null_or_float_mask = [value is None or isinstance(value, float) for value in row]
    exact_values = [
        value for value, is_masked in zip(row, null_or_float_mask) if not is_masked
    ]
    return [
        null_or_float_mask,
        exact_values,
        [value for value in row if isinstance(value, float)],
    ]


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-7)
    return value == other
