"""Pre-load data quality checks, and dry runs that preview a load's changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.model import (
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    INVENTORY,
    PRODUCTS,
    TABLES,
    Table,
)
from storeflow.operators import changes, loading, quality
from storeflow.operators.admission import validate_delivery
from storeflow.operators.cleaning import get_price_list
from storeflow.session import map_concurrently
from storeflow.sources.inputs import Inputs
from storeflow.toolkit.scratch import Scratch


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows that violate each primary key, not-null, foreign key and length constraint.

    Returns one row per check, even if it has no violations. Checks are independent, so a row may be
    counted by more than one.
    """
    data = Inputs(spark, data_dir)
    deliveries = {table: data.delivery(table) for table in TABLES}
    return quality.count_constraint_violations(
        deliveries, {table: data.table(table) for table in DIMENSIONS}
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the incoming tables that have a single-column primary key.

    Returns one row per table and duplicate key, plus one row with a null `key_value` for all of a table's
    null keys. For a duplicate key, a `distinct_rows` of 1 means the rows are exact duplicates.
    """
    data = Inputs(spark, data_dir)

    def find_violations(table: Table) -> DataFrame:
        return quality.find_key_violations(data.delivery(table), table).select(
            F.lit(table.delivery).alias("table_name"),
            F.col(table.key[0]).alias("key_value"),
            "row_count",
            "distinct_rows",
        )

    return quality.union_by_name(
        map_concurrently(
            spark, find_violations, [table for table in TABLES if len(table.key) == 1]
        )
    )


def inventory_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate and conflicting (product, date) keys in the incoming inventory.

    The `problem` column is null_key, copies or conflict.
    """
    violations = quality.find_key_violations(
        Inputs(spark, data_dir).delivery(INVENTORY), INVENTORY
    )
    return violations.withColumn("problem", quality.classify_key_violation(INVENTORY))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the facts, and flag those that the incoming dimension data contains.

    Returns one row per foreign key column and orphaned id, with its row count and first and last date.
    Null ids aren't treated as orphans.
    """
    data = Inputs(spark, data_dir)
    return quality.union_by_name(
        quality.find_orphan_keys(
            data.delivery(table),
            table,
            field,
            data.table(field.parent),
            data.delivery(field.parent),
        )
        for table in FACTS
        for field in table.references
    )


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming strings that exceed the maximum length of their warehouse column.

    Returns one row per value, with the id of its source row. Lengths are in Unicode code points,
    including spaces.
    """
    data = Inputs(spark, data_dir)
    return quality.union_by_name(
        quality.find_overlong_values(data.delivery(table), table)
        for table in TABLES
        if table.limited
    )


def warehouse_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the nightly load and count the rows it would reject, by table and reason.

    Unlike in `constraint_report`, only a row's first violation is counted, exact duplicates aren't
    violations, and foreign keys may match dimension rows from the same batch. No table is modified.
    """
    return loading.preview_rejections(Inputs(spark, data_dir))


def upsert_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what the customer upsert would insert, update, set to null or reject.

    Returns one row per incoming customer_id. Each update lists its `changed_columns` and counts those
    that would be set to null.
    """
    data = Inputs(spark, data_dir)
    return changes.preview_merge(
        data.customers,
        validate_delivery(data.delivery(CUSTOMERS), CUSTOMERS, Scratch(spark)),
        CUSTOMERS,
    )


def repricing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate how the incoming prices would restate each product's historical repriced revenue.

    Returns one row per incoming product that passes validation and has a changed price, with its valid
    sales valued at both the current and the new price.
    """
    data = Inputs(spark, data_dir)
    accepted = validate_delivery(
        data.delivery(PRODUCTS), PRODUCTS, Scratch(spark)
    ).accepted
    return changes.repricing_impact(data.sales, get_price_list(data.products), accepted)
