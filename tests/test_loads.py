"""Test warehouse loads, quarantining of invalid rows, and recovery after an interruption."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from storeflow.errors import InvalidInputError
from storeflow.model import (
    CUSTOMERS,
    DIMENSIONS,
    INVENTORY,
    PRODUCTS,
    SALES,
    STORES,
    TABLES,
    Table,
)
from storeflow.plans import loads, reports
from storeflow.plans.statements import load_sql
from storeflow.sources.inputs import Inputs
from storeflow.sources.stored_table import StoredTable, TableVersion
from storeflow.sources.warehouse import Warehouse
from storeflow.toolkit.scratch import shared_folder
from tests.support import (
    make_arrival,
    assert_tables_equal,
    query_duckdb,
    sale,
    to_tuples,
    to_multiset,
    write_tables,
)

DIMENSION_ROWS = {table.name: [{table.key[0]: 1}] for table in DIMENSIONS}
# One valid, synthetic CSV record per feed.
CSV_LINES = {
    CUSTOMERS: "1,Ann,F,30,Ayr,AY,North,2023-05-01,Gold",
    PRODUCTS: "1,Toys,Cars,Racer,1.50,4.00",
    STORES: "1,Hill,Ayr,AY,North",
    SALES: "1,2024-01-15,1,1,1,2,0.10,cash,7.20",
    INVENTORY: "1,2024-01-15,9,0,2,7",
}


def write_feeds(feed_dir: Path, overrides: Mapping[Table, str]) -> str:
    feed_dir.mkdir()
    for table, text in (CSV_LINES | overrides).items():
        (feed_dir / f"{table.feed}.csv").write_text(
            f"{','.join(table.columns)}\n{text}\n"
        )
    return str(feed_dir)


def quarantined(spark: SparkSession, warehouse_dir: Path, name: str) -> DataFrame:
    return spark.read.parquet(str(warehouse_dir / "quarantine" / name))


def test_upsert_overwrites_with_nulls_inserts_and_never_deletes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        stores=[(1, "Old", "Ayr"), (2, "Absent", "Ely"), (3, "Disputed", "Rye")],
        stores_staging=[
            (1, "New"),
            (1, "New"),
            (3, "One"),
            (3, "Other"),
            (4, "Added"),
            (None, "Lost"),
            (5, "x" * 101),
        ],
    )
    expected = [
        (1, "New", None),
        (2, "Absent", "Ely"),
        (3, "Disputed", "Rye"),
        (4, "Added", None),
    ]
    for _ in range(2):
        stored_df = loads.upsert_stores(
            spark, input_dir, str(tmp_path / "house")
        ).select("store_id", "store_name", "city")
        assert sorted(to_tuples(stored_df)) == expected
        assert to_multiset(
            quarantined(spark, tmp_path / "house", "stores").select(
                "store_id", "reason"
            )
        ) == {
            (3, "conflicting_key"): 2,
            (None, "null_key"): 1,
            (5, "too_long_store_name"): 1,
        }


def test_second_upsert_merges_into_stored_table_instead_of_input_snapshot(
    spark, tmp_path
):
    for batch in (1, 2):
        input_dir = write_tables(
            tmp_path / f"in{batch}", stores=[(10 * batch,)], stores_staging=[(batch,)]
        )
        stored_df = loads.upsert_stores(spark, input_dir, str(tmp_path / "house"))
    assert sorted(to_tuples(stored_df.select("store_id"))) == [(1,), (2,), (10,)]


def test_reload_replaces_all_rows_and_records_rejection_reasons(either_scale, tmp_path):
    initial_dir = write_tables(
        tmp_path / "earlier",
        pos_transactions=[sale(99, "2020-01-01")],
        **DIMENSION_ROWS,
    )
    loads.reload_transactions(either_scale, initial_dir, str(tmp_path / "house"))
    valid_rows = [
        sale(1),
        sale(2, quantity=None, gross_amount=None),
        sale(3),
        sale(3),
        sale(3),
    ]
    invalid_rows = [
        sale(None),
        sale(None),
        sale(4),
        sale(4, store_id=9),
        sale(5, None),
        sale(6, customer_id=None),
    ]
    invalid_rows += [
        sale(7, customer_id=9),
        sale(8, store_id=9),
        sale(9, product_id=9),
        sale(10, payment_method="x" * 51),
    ]
    input_dir = write_tables(
        tmp_path / "in", pos_transactions=valid_rows + invalid_rows, **DIMENSION_ROWS
    )

    stored_df = loads.reload_transactions(
        either_scale, input_dir, str(tmp_path / "house")
    )
    assert sorted(to_tuples(stored_df.select("transaction_id"))) == [(1,), (2,), (3,)]
    rejected_df = quarantined(either_scale, tmp_path / "house", SALES.name)
    assert to_multiset(rejected_df.select("transaction_id", "reason", "copies")) == {
        (None, "null_key", 2): 1,
        (4, "conflicting_key", 1): 2,
        (5, "missing_transaction_date", 1): 1,
        (6, "missing_customer_id", 1): 1,
        (7, "unknown_customer_id", 1): 1,
        (8, "unknown_store_id", 1): 1,
        (9, "unknown_product_id", 1): 1,
        (10, "too_long_payment_method", 1): 1,
    }


def test_feed_merge_is_idempotent_and_quarantines_null_keys(spark, messy_dir, tmp_path):
    for _ in range(2):
        merged_df = loads.merge_transaction_feed(spark, messy_dir, str(tmp_path))
    assert_tables_equal(
        merged_df, query_duckdb(messy_dir, load_sql("merge_transaction_feed"))
    )
    null_key_rows = query_duckdb(
        messy_dir,
        "SELECT *, 'null_key' AS reason FROM transaction_feed WHERE transaction_id IS NULL",
    )
    assert_tables_equal(
        quarantined(spark, tmp_path, "transaction_feed").drop("load"), null_key_rows
    )


@pytest.mark.parametrize("stop_at", [PRODUCTS, SALES], ids=lambda table: table.name)
def test_interrupted_load_resumes_on_rerun(
    spark, messy_dir, tmp_path, monkeypatch, stop_at
):
    warehouse = Warehouse(spark, tmp_path)
    original_commit = StoredTable.commit
    scratch_before = set(Path(shared_folder(spark)).iterdir())

    def interrupt_before_commit(
        table: StoredTable, version: TableVersion, **metadata
    ) -> None:
        if "load_id" in metadata and table.location == warehouse.path(stop_at.name):
            raise InterruptedError
        original_commit(table, version, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "commit", interrupt_before_commit)
        loads.warehouse_load(spark, messy_dir, warehouse.location, load_id="night")
    assert warehouse.read(SALES).isEmpty()
    assert (
        Inputs(spark, messy_dir)
        .products.join(warehouse.read(PRODUCTS), "product_id", "left_anti")
        .isEmpty()
    )
    customers_version = warehouse.table(CUSTOMERS).latest()

    summary_df = loads.warehouse_load(
        spark, messy_dir, warehouse.location, load_id="night"
    )
    assert_tables_equal(summary_df, query_duckdb(messy_dir, load_sql("warehouse_load")))
    assert warehouse.table(CUSTOMERS).latest() == customers_version
    for table in DIMENSIONS:
        assert_tables_equal(
            warehouse.read(table),
            query_duckdb(messy_dir, load_sql(f"upsert_{table.name}")),
        )
    for row in summary_df.collect():
        assert quarantined(spark, tmp_path, row.table_name).count() == row.rows_rejected
    assert set(Path(shared_folder(spark)).iterdir()) == scratch_before


def test_csv_load_builds_warehouse_readable_by_sql_and_reports(spark, tmp_path):
    warehouse_dir = tmp_path / "ware house"
    loads.warehouse_build_and_load(
        spark, write_feeds(tmp_path / "first", {}), str(warehouse_dir), database="shop"
    )
    lines = {
        CUSTOMERS: "2,Bo,,,,,,,",
        SALES: "2,2024-02-01,2,1,1,1,0,card,4\n3,2024-02-01,7,1,1,1,0,card,4\noops",
    }
    second_dir = write_feeds(tmp_path / "second", lines)
    summary_df = loads.warehouse_build_and_load(
        spark, second_dir, str(warehouse_dir), database="shop"
    )

    assert {("customers", 1, 0, 1, 2), ("transactions", 3, 1, 1, 1)} < set(
        to_tuples(summary_df)
    )
    assert to_tuples(
        quarantined(spark, warehouse_dir, "transactions_lines").select(
            "line_no", "line"
        )
    ) == [(4, "oops")]
    assert to_tuples(reports.revenue_by_month(spark, str(warehouse_dir))) == [
        (date(2024, 2, 1), 4)
    ]
    for table in TABLES:
        assert spark.table(f"shop.{table.name}").dtypes == [
            (field.name, field.type) for field in table.fields
        ]

    reader_session = spark.newSession()
    Warehouse(reader_session, warehouse_dir).register("shop", make_current=True)
    buyers_df = reader_session.sql(
        "SELECT customer_name FROM pos_transactions JOIN customers USING (customer_id)"
    )
    assert to_tuples(buyers_df) == [("Bo",)]

    loads.upsert_stores(
        spark,
        write_tables(tmp_path / "third", stores_staging=[(1, "Renamed")]),
        str(warehouse_dir),
    )
    assert to_tuples(reader_session.sql("SELECT store_name FROM stores")) == [
        ("Renamed",)
    ]


def test_register_rejects_unsafe_database_name(spark, tmp_path):
    with pytest.raises(InvalidInputError):
        Warehouse(spark, tmp_path).register("shop`.other")


def test_load_exceeding_rejection_threshold_preserves_fact_table(spark, tmp_path):
    warehouse_dir = tmp_path / "house"
    loads.warehouse_build_and_load(
        spark,
        write_feeds(tmp_path / "first", {}),
        str(warehouse_dir),
        max_refused_share=0,
    )
    invalid_dir = write_feeds(
        tmp_path / "second",
        {SALES: "2,2024-02-01,1,1,1,1,0,card,4\n3;2024-02-01\n4,,1,1,1,1,0,,4"},
    )
    with pytest.raises(InvalidInputError, match="2 of 3 rows for pos_transactions"):
        loads.warehouse_build_and_load(
            spark, invalid_dir, str(warehouse_dir), max_refused_share=0.5
        )
    assert to_tuples(
        Warehouse(spark, warehouse_dir).read(SALES).select("transaction_id")
    ) == [(1,)]
    assert quarantined(spark, warehouse_dir, "transactions_lines").count() == 1


def test_rejects_warehouse_as_csv_input_without_data_loss(spark, frame, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.create_missing({SALES: frame(SALES.schema, [sale(1)])})
    with pytest.raises(InvalidInputError):
        loads.warehouse_build_and_load(spark, warehouse.location, warehouse.location)
    assert warehouse.read(SALES).count() == 1


def test_rejection_threshold_prevents_empty_load_from_truncating_fact_table(
    spark, tmp_path
):
    warehouse_dir = str(tmp_path / "house")
    empty_input_dir = write_tables(tmp_path / "empty", **DIMENSION_ROWS)
    loads.reload_transactions(
        spark,
        write_tables(tmp_path / "in", pos_transactions=[sale(1)], **DIMENSION_ROWS),
        warehouse_dir,
    )
    with pytest.raises(InvalidInputError, match="pos_transactions is empty"):
        loads.warehouse_load(
            spark, empty_input_dir, warehouse_dir, max_refused_share=0.1
        )
    assert Warehouse(spark, warehouse_dir).read(SALES).count() == 1
    assert loads.reload_transactions(spark, empty_input_dir, warehouse_dir).isEmpty()


@pytest.mark.parametrize("load_ids", [(None, None), ("2025/01/01", "2025/01/02")])
def test_quarantine_retains_rows_from_each_load(spark, tmp_path, load_ids):
    for batch, load_id in enumerate(load_ids):
        input_dir = write_tables(
            tmp_path / f"in{batch}", stores_staging=[(None, f"Night {batch}")]
        )
        loads.upsert_stores(spark, input_dir, str(tmp_path / "house"), load_id)
    names_df = quarantined(spark, tmp_path / "house", "stores").select("store_name")
    assert sorted(to_tuples(names_df)) == [("Night 0",), ("Night 1",)]


def test_quarantine_replay_handles_late_arriving_dimensions_and_is_idempotent(
    spark, tmp_path
):
    sales = [
        sale(1),
        sale(2, store_id=2),
        sale(2, store_id=2),
        sale(3, store_id=3),
        sale(4, None, store_id=2),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        pos_transactions=sales,
        stores_staging=[(2,), (None,)],
        **DIMENSION_ROWS,
    )
    warehouse = Warehouse(spark, tmp_path / "house")
    first_replay_df = loads.quarantine_replay(spark, input_dir, warehouse.location)
    version = warehouse.table(SALES).latest()
    for outcomes_df in (
        first_replay_df,
        loads.replay_quarantine(spark, warehouse.location),
    ):
        expected = [(2, "admitted"), (3, "still_orphan"), (4, "missing_value")]
        assert (
            sorted(to_tuples(outcomes_df.select("transaction_id", "outcome")))
            == expected
        )
    assert sorted(to_tuples(warehouse.read(SALES).select("transaction_id"))) == [
        (1,),
        (2,),
    ]
    assert warehouse.table(SALES).latest() == version
    assert [
        quarantined(spark, tmp_path / "house", name).count()
        for name in (SALES.name, "stores")
    ] == [3, 1]


def test_csv_pipeline_builds_all_five_reports_from_current_database(spark, tmp_path):
    session = spark.newSession()
    sales_csv = "1,2024-01-15,1,1,1,2,0.10,cash,7.20\n2,2024-02-01,1,1,1,1,0.30,card,4\n3,2024-02-01,1,9,1,1,0,card,99"
    feed_dir = write_feeds(tmp_path / "in", {SALES: sales_csv})
    reports_df = loads.csv_to_reports_run(
        session,
        feed_dir,
        str(tmp_path / "house"),
        str(tmp_path / "out"),
        database="nightly",
    )
    metrics_df = reports_df.selectExpr(
        "report",
        "id",
        "string(date)",
        "double(amount)",
        "segment",
        "closing_stock",
        "orders",
    )
    assert sorted(to_tuples(metrics_df)) == [
        ("customer_segments", 1, None, 11.2, "High", None, None),
        ("revenue_by_month", None, "2024-01-01", 7.2, None, None, None),
        ("revenue_by_month", None, "2024-02-01", 4.0, None, None, None),
        ("stockouts", 1, "2024-01-15", None, None, 7, None),
        ("store_kpis", 1, None, 11.2, None, None, 2),
        ("top_products", 1, None, 11.2, None, None, None),
    ]
    assert (
        session.catalog.currentDatabase() == "nightly"
        and session.table("pos_transactions").count() == 2
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(
        reports.CONTROL_COLUMNS
    )


def test_customer_history_skips_unchanged_records_and_tracks_reverted_values(
    either_scale, tmp_path
):
    cities = [
        ("2025-01-01", "Ayr"),
        ("2025-01-02", "Rye"),
        ("2025-01-02", "Ely"),
        ("2025-01-03", "Ely"),
    ]
    cities += [("2025-01-04", "x" * 101), ("2025-01-05", "Ayr")]
    feed = [
        make_arrival(arrival_id, day, {"customer_id": 1, "city": city})
        for arrival_id, (day, city) in enumerate(cities)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        customers=[{"customer_id": 1, "city": "Ayr"}],
        customer_feed=feed,
    )
    history_df = loads.customer_history(
        either_scale, input_dir, str(tmp_path / "house")
    )
    periods_df = history_df.selectExpr(
        "version", "city", "day(valid_from)", "day(valid_to)"
    )
    assert sorted(to_tuples(periods_df)) == [
        (1, "Ayr", None, 2),
        (2, "Ely", 2, 5),
        (3, "Ayr", 5, None),
    ]
    rejected_df = quarantined(either_scale, tmp_path / "house", "customer_history")
    assert to_tuples(rejected_df.select("arrival_id", "reason")) == [
        (4, "too_long_city")
    ]
