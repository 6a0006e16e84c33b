"""Read-only data quality reports on deliveries that violate the model's constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.model import Field, Table
from storeflow.session import map_concurrently
from storeflow.toolkit.distinct import flag_possible_duplicates, find_duplicate_keys
from storeflow.toolkit.frames import has_null, union_by_name
from storeflow.toolkit.scratch import Scratch


def find_key_violations(delivery: DataFrame, table: Table) -> DataFrame:
    """Return `row_count` and `distinct_rows` for each key that is duplicated or contains a null."""
    flagged = flag_possible_duplicates(
        delivery, table.key, Scratch(delivery.sparkSession)
    )
    row_counts = (
        flagged.filter(F.col("may_repeat") | has_null(table.key))
        .groupBy(table.columns)
        .count()
    )
    key_counts = row_counts.groupBy(*table.key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.filter((F.col("row_count") > 1) | has_null(table.key))


def classify_key_violation(table: Table) -> Column:
    """Classify a `find_key_violations` row as null_key, copies (exact duplicates) or conflict."""
    return (
        F.when(has_null(table.key), "null_key")
        .when(F.col("distinct_rows") == 1, "copies")
        .otherwise("conflict")
    )


def find_orphan_keys(
    facts: DataFrame, table: Table, field: Field, parent: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return foreign keys in `field` missing from `parent`, with row count, date range and whether they are in `pending`."""
    staged_keys = (
        pending.select(field.name).distinct().withColumn("staged", F.lit(True))
    )
    return (
        _find_unmatched_ids(
            facts,
            field,
            parent,
            F.min(table.date).alias("first_date"),
            F.max(table.date).alias("last_date"),
        )
        .join(staged_keys, field.name, "left")
        .select(
            F.lit(table.delivery).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("key_value"),
            "row_count",
            "first_date",
            "last_date",
            F.col("staged").isNotNull().alias("staged"),
        )
    )


def find_overlong_values(delivery: DataFrame, table: Table) -> DataFrame:
    """Return one row per string value that exceeds its column's maximum length."""
    lengths = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.length(field.name).alias("value_length"),
            F.lit(field.limit).alias("max_length"),
        )
        for field in table.limited
    ]
    any_too_long = F.greatest(
        F.lit(False), *(F.length(field.name) > field.limit for field in table.limited)
    )
    return (
        delivery.filter(any_too_long)
        .select(
            F.lit(table.delivery).alias("table_name"),
            F.col(table.key[0]).alias("key_value"),
            F.inline(F.array(*lengths)),
        )
        .filter(F.col("value_length") > F.col("max_length"))
    )


def count_constraint_violations(
    deliveries: Mapping[Table, DataFrame], parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per declared constraint, with the number of violations and rows checked.

    The checks are independent, so one row may be counted under several constraints.
    """

    def run_table_checks(table: Table) -> DataFrame:
        delivery = deliveries[table]
        keys = delivery.select(*table.key)
        if table.date:
            # Fact keys are high-cardinality and mostly sequential, so prefilter them in packed form.
            keys = flag_possible_duplicates(keys, table.key, Scratch(spark)).filter(
                "may_repeat"
            )
        results = [
            _run_row_level_checks(delivery, table),
            _run_uniqueness_check(find_duplicate_keys(keys, table.key), table),
        ]
        return union_by_name(
            [*results, _run_foreign_key_checks(delivery, table, parents)]
            if table.references
            else results
        )

    spark = next(iter(deliveries.values())).sparkSession
    reports = map_concurrently(spark, run_table_checks, deliveries)
    return union_by_name(reports).withColumn(
        "rows_checked", F.max("rows_checked").over(Window.partitionBy("table_name"))
    )


def _find_unmatched_ids(
    facts: DataFrame, field: Field, parent: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the ids missing from `parent`, aggregating facts per id before the join to avoid skew."""
    by_id = facts.filter(F.col(field.name).isNotNull()).groupBy(field.name)
    id_counts = by_id.agg(F.count("*").alias("row_count"), *aggregates)
    return id_counts.join(parent.select(field.name), field.name, "left_anti")


def _run_row_level_checks(delivery: DataFrame, table: Table) -> DataFrame:
    """Run all of a table's not_null and length checks in one pass."""
    predicates = {
        ("not_null", field.name): F.col(field.name).isNull() for field in table.required
    }
    predicates |= {
        ("length", field.name): F.length(field.name) > field.limit
        for field in table.limited
    }
    return _build_check_report(
        delivery,
        table,
        {check: F.count_if(is_violation) for check, is_violation in predicates.items()},
        F.count("*"),
    )


def _run_uniqueness_check(duplicate_keys: DataFrame, table: Table) -> DataFrame:
    return _build_check_report(
        duplicate_keys, table, {("unique", ",".join(table.key)): F.sum("row_count")}
    )


def _run_foreign_key_checks(
    delivery: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Run all of a table's foreign key checks in one pass, aggregating to one row per id before the join."""
    fields = list(enumerate(table.references))
    foreign_keys = delivery.select(
        F.posexplode(F.array(*(field.name for _, field in fields))).alias("kind", "id")
    ).dropna()
    parent_keys = union_by_name(
        parents[field.parent].selectExpr(f"{index} AS kind", f"{field.name} AS id")
        for index, field in fields
    )
    orphan_keys = (
        foreign_keys.groupBy("kind", "id")
        .count()
        .join(parent_keys, ["kind", "id"], "left_anti")
    )
    counts = {
        ("reference", field.name): F.sum(F.when(F.col("kind") == index, F.col("count")))
        for index, field in fields
    }
    return _build_check_report(orphan_keys, table, counts)


def _build_check_report(
    df: DataFrame,
    table: Table,
    violations: Mapping[tuple[str, str], Column],
    rows_checked: Column | None = None,
) -> DataFrame:
    """Build one report row for each aggregate in `violations`, which is keyed by (check, column)."""
    results = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(column).alias("column_name"),
            F.zeroifnull(count).alias("violations"),
        )
        for (check, column), count in violations.items()
    ]
    totals = df.agg(
        F.array(*results).alias("results"),
        F.lit(rows_checked).cast("bigint").alias("rows_checked"),
    )
    return totals.select(
        F.lit(table.delivery).alias("table_name"), F.inline("results"), "rows_checked"
    )
