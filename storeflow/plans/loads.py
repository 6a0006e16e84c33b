"""Warehouse load jobs.

Identical incoming rows are deduplicated. Rows with a null or conflicting key, a missing required value,
an overlong string or an unknown foreign key are quarantined with a rejection reason under the load's
`load_id`. A missing warehouse table is seeded from its copy in the input directory, or created empty.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.model import (
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    INVENTORY,
    PRODUCTS,
    SALES,
    STORES,
    Table,
)
from storeflow.operators.admission import get_row_error
from storeflow.operators.changes import (
    HISTORY_COLUMNS,
    build_scd2_history,
    get_latest_versions,
)
from storeflow.operators.loading import Counts, CsvLoad, Load, replay_rejected_rows
from storeflow.plans.reports import union_reports, write_standard_reports
from storeflow.session import map_concurrently
from storeflow.sources.inputs import CatalogInputs, Inputs
from storeflow.sources.outputs import Outputs
from storeflow.sources.warehouse import Warehouse
from storeflow.toolkit.frames import create_literal_df
from storeflow.toolkit.scratch import Scratch, cleans_up_scratch


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert the incoming customers and return the updated table.

    Existing customers are overwritten, even by nulls, and new ones are inserted. No rows are deleted.
    """
    return _upsert(
        Inputs(spark, data_dir), Warehouse(spark, warehouse_dir), CUSTOMERS, load_id
    )


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert the incoming products, including new costs and prices, and return the updated table.

    Existing products are overwritten, even by nulls, and new ones are inserted. No rows are deleted.
    """
    return _upsert(
        Inputs(spark, data_dir), Warehouse(spark, warehouse_dir), PRODUCTS, load_id
    )


def upsert_stores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert the incoming stores and return the updated table.

    Existing stores are overwritten, even by nulls, and new ones are inserted. No rows are deleted.
    """
    return _upsert(
        Inputs(spark, data_dir), Warehouse(spark, warehouse_dir), STORES, load_id
    )


def reload_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Overwrite the sales table with the incoming rows that satisfy its constraints, and return it.

    A sale needs a unique id, a date, and a customer, store and product that exist in the input directory's
    dimensions. Quantities, discounts and amounts aren't validated; that is left to the cleaning step.
    """
    return _reload(
        Inputs(spark, data_dir), Warehouse(spark, warehouse_dir), SALES, load_id
    )


def reload_inventory(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Overwrite the inventory table with the incoming rows that satisfy its constraints, and return it.

    A row needs a known product, a date and no conflicting row for that key. Quantities aren't validated.
    """
    return _reload(
        Inputs(spark, data_dir), Warehouse(spark, warehouse_dir), INVENTORY, load_id
    )


def merge_transaction_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Incrementally merge new, late-arriving and corrected sales into the sales table, and return it.

    The latest row received for an id replaces all existing rows with that id. Rows with a null id are
    quarantined; no other validation is applied. Only the affected months are rewritten.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _create_missing_tables(warehouse, data, [SALES])
    feed = data.transaction_feed
    null_key_df = feed.filter(F.col("transaction_id").isNull()).withColumn(
        "reason", F.lit("null_key")
    )
    warehouse.quarantine("transaction_feed", null_key_df, load_id)
    with Scratch(spark) as scratch:
        latest_df = scratch.keep(
            get_latest_versions(feed, SALES.key).select(SALES.columns)
        )
        warehouse.table(SALES).merge(latest_df, SALES.key)
    return warehouse.read(SALES)


def replay_quarantine(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load the quarantined sales whose customer, store and product now exist in the warehouse.

    Reads the rows rejected by the last sales load, not the source data. Returns each with its outcome:
    null_key, conflicting_key, missing_value, too_long, still_orphan or admitted. The replay is
    idempotent.
    """
    return replay_rejected_rows(Warehouse(spark, warehouse_dir), SALES)


def quarantine_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales, upsert their late-arriving dimensions, then replay the quarantined sales.

    The resulting sales table matches a full reload against the updated dimensions. Returns the result
    of `replay_quarantine`.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _create_missing_tables(warehouse, data, DIMENSIONS)
    load = Load(data, warehouse)
    load.table(SALES)
    map_concurrently(spark, load.table, DIMENSIONS)
    return replay_quarantine(spark, warehouse.location)


@cleans_up_scratch
def customer_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Rebuild and return the SCD Type 2 customer history table, with a validity period per version.

    A customer's history starts with their row in the input directory, followed by their updates in the
    feed, which must contain every update since that row. Ties on received time go to the highest
    arrival_id, and no-op updates don't create a version. Updates with a null id or an overlong string
    are quarantined.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    updates = data.customer_feed.withColumn("reason", get_row_error(CUSTOMERS))
    warehouse.quarantine(
        "customer_history", updates.filter(F.col("reason").isNotNull()), load_id
    )
    history_table = warehouse.derived(
        "customer_history", f"{CUSTOMERS.schema}, {HISTORY_COLUMNS}"
    )
    history_table.replace(
        build_scd2_history(
            data.customers, updates.filter(F.col("reason").isNull()), CUSTOMERS
        )
    )
    return history_table.read()


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
    max_refused_share: float = 1.0,
) -> DataFrame:
    """Load all five typed inputs, and return the number of rows read, accepted, rejected and stored per table.

    Rerunning with the `load_id` of an interrupted load resumes it: completed tables are skipped, and
    the counts cover the entire load.
    """
    return load_deliveries(
        Load(
            Inputs(spark, data_dir),
            Warehouse(spark, warehouse_dir),
            load_id,
            max_refused_share,
        )
    )


def warehouse_build_and_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
    max_refused_share: float = 1.0,
    database: str = "storeflow",
    dimensions_dir: str | None = None,
) -> DataFrame:
    """Build the warehouse from the five raw CSV feeds, parsed by column position, and return audit counts.

    Creates any missing tables, seeding dimensions from `dimensions_dir` or the input directory. Then
    upserts the dimensions, overwrites the facts and registers the tables in `database` for SQL queries.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _create_missing_tables(
        warehouse, Inputs(spark, dimensions_dir or data_dir), DIMENSIONS, empty=FACTS
    )
    counts = CsvLoad(
        Inputs(spark, data_dir), warehouse, load_id, max_refused_share
    ).all_tables()
    warehouse.register(database)
    return _summarize_load(
        warehouse, counts, ["lines_read", "lines_unparsed", "rows_accepted"]
    ).drop("table_name")


@cleans_up_scratch
def csv_to_reports_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    load_id: str | None = None,
    max_refused_share: float = 1.0,
    database: str = "reporting",
    dimensions_dir: str | None = None,
) -> DataFrame:
    """Load the five raw CSV feeds, write the five standard reports and return the union of their rows.

    Loads the warehouse like `warehouse_build_and_load`, and leaves `database` as the session's current
    database, so the reports and any later SQL queries can use unqualified table names.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _create_missing_tables(
        warehouse, Inputs(spark, dimensions_dir or data_dir), DIMENSIONS, empty=FACTS
    )
    CsvLoad(Inputs(spark, data_dir), warehouse, load_id, max_refused_share).all_tables()
    warehouse.register(database, make_current=True)
    return union_reports(
        write_standard_reports(
            CatalogInputs(spark, warehouse.location), Outputs(spark, output_dir)
        )
    )


@cleans_up_scratch
def load_and_report_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    load_id: str | None = None,
    max_refused_share: float = 1.0,
) -> DataFrame:
    """Run the nightly pipeline: load the five typed inputs, then write the five standard reports.

    The reports include only successfully loaded rows. Returns the store KPI report.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _create_missing_tables(warehouse, data, DIMENSIONS, empty=FACTS)
    Load(data, warehouse, load_id, max_refused_share).all_tables()
    reports = write_standard_reports(
        Inputs(spark, warehouse.location), Outputs(spark, output_dir)
    )
    return reports["store_kpis"].orderBy(F.desc("revenue"), "store_id")


def load_deliveries(load: Load) -> DataFrame:
    """Run the steps of `warehouse_load` with a preconfigured `Load`."""
    _create_missing_tables(load.warehouse, load.data, DIMENSIONS, empty=FACTS)
    return _summarize_load(
        load.warehouse,
        load.all_tables(),
        ["rows_read", "rows_accepted", "rows_rejected"],
    ).drop("feed")


def _upsert(
    data: Inputs, warehouse: Warehouse, table: Table, load_id: str | None
) -> DataFrame:
    _create_missing_tables(warehouse, data, [table])
    Load(data, warehouse, load_id).table(table)
    return warehouse.read(table)


@cleans_up_scratch
def _reload(
    data: Inputs, warehouse: Warehouse, table: Table, load_id: str | None
) -> DataFrame:
    parents = {field.parent: data.table(field.parent) for field in table.references}
    Load(data, warehouse, load_id).table(table, parents)
    return warehouse.read(table)


def _create_missing_tables(
    warehouse: Warehouse,
    data: Inputs,
    tables: Sequence[Table],
    empty: Sequence[Table] = (),
) -> None:
    """Create missing tables, seeding `tables` from the input directory where possible and leaving `empty` unseeded."""
    seed_data = {table: data.table(table) for table in tables if data.has_stored(table)}
    warehouse.create_missing(seed_data, [*tables, *empty])


def _summarize_load(
    warehouse: Warehouse, counts: Mapping[Table, Counts], metrics: Sequence[str]
) -> DataFrame:
    """Return one row per table with the selected load metrics and its current row count."""
    row_counts = map_concurrently(
        warehouse.spark, lambda table: warehouse.read(table).count(), counts
    )
    rows = [
        (table.name, table.feed, *map(counts[table].get, metrics), rows_after)
        for table, rows_after in zip(counts, row_counts)
    ]
    metrics_ddl = ", ".join(f"{metric} bigint" for metric in [*metrics, "rows_after"])
    return create_literal_df(
        warehouse.spark, rows, f"table_name string, feed string, {metrics_ddl}"
    )
