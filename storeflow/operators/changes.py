"""Change data processing: latest record per key, SCD Type 2 history and merge previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions.money import line_total_cents, sum_cents_as_money
from storeflow.model import Table
from storeflow.operators.admission import ValidationResult
from storeflow.operators.cleaning import filter_valid_sales
from storeflow.toolkit.frames import has_null
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.ranking import with_lag_and_lead
from storeflow.toolkit.scratch import materialize

VERSION_ORDER_COLUMNS = ["received_at", "arrival_id"]
HISTORY_COLUMNS = "version int, valid_from timestamp_ntz, valid_to timestamp_ntz"


def get_latest_versions(change_feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the last received record for each non-null key, breaking ties by the highest arrival_id.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle
    and the same code works on a stream.
    """
    value_columns = [
        name
        for name in change_feed.columns
        if name not in (*key, *VERSION_ORDER_COLUMNS)
    ]
    latest = (
        change_feed.filter(~has_null(key))
        .groupBy(*key)
        .agg(F.max(F.struct(*VERSION_ORDER_COLUMNS, *value_columns)).alias("newest"))
    )
    return latest.select(*key, "newest.*").select(change_feed.columns)


def build_scd2_history(
    existing: DataFrame, change_feed: DataFrame, table: Table
) -> DataFrame:
    """Return every version of each key with `HISTORY_COLUMNS`: the existing row, then each record that changes it.

    A version is valid from its received_at until the next version's. The existing row has a null
    valid_from, and the latest version has a null valid_to.
    """
    key = list(table.key)
    values = F.struct(*table.attributes)
    by_key_and_time = change_feed.groupBy(
        *key, F.col("received_at").alias("valid_from")
    )
    updates = by_key_and_time.agg(F.max_by(values, "arrival_id").alias("values"))
    versions = updates.unionByName(
        existing.select(*key, values.alias("values")), allowMissingColumns=True
    )
    changed = with_lag_and_lead(versions, key, ["valid_from"], "values").filter(
        ~F.col("values").eqNullSafe(F.col("previous"))
    )
    return with_lag_and_lead(
        materialize(changed.select(versions.columns)), key, ["valid_from"], "valid_from"
    ).select(
        *key,
        "values.*",
        F.col("position").cast("int").alias("version"),
        "valid_from",
        F.col("next").alias("valid_to"),
    )


def preview_merge(
    existing: DataFrame, validation: ValidationResult, table: Table
) -> DataFrame:
    """Return the action a merge would take for each delivered key: reject, insert, update or unchanged.

    Updates also list the changed columns and count how many would be overwritten with null.
    """
    key = list(table.key)
    before = existing.select(*key, F.struct(*table.attributes).alias("before"))
    column_pairs = [
        (name, F.col("before")[name], F.col(name)) for name in table.attributes
    ]
    changed_columns = F.concat_ws(
        ",", *(F.when(~old.eqNullSafe(new), name) for name, old, new in column_pairs)
    )
    nulled_count = sum(
        (old.isNotNull() & new.isNull()).cast("int") for _, old, new in column_pairs
    )
    action = (
        F.when(F.col("before").isNull(), "insert")
        .when(changed_columns == "", "unchanged")
        .otherwise("update")
    )
    accepted_actions = validation.accepted.join(before, key, "left").select(
        *key,
        action.alias("action"),
        F.when(action == "update", changed_columns).alias("changed_columns"),
        nulled_count.alias("nulled_count"),
    )
    rejected_keys = validation.rejected.filter(~has_null(key)).select(key).distinct()
    return accepted_actions.unionByName(
        rejected_keys.withColumns(
            {"action": F.lit("reject"), "nulled_count": F.lit(0)}
        ),
        allowMissingColumns=True,
    )


def repricing_impact(
    sales: DataFrame, products: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Compare historical valid sales at the old and new price for each product whose price would change."""
    price_changes = materialize(
        accepted.select("product_id", F.col("price").alias("new_price"))
        .join(
            products.select("product_id", F.col("price").alias("old_price")),
            "product_id",
            "left",
        )
        .filter(~F.col("new_price").eqNullSafe(F.col("old_price")))
    )
    restated = (
        join_dimension(filter_valid_sales(sales), price_changes, "product_id", "inner")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_rows"),
            sum_cents_as_money(line_total_cents("old_price").cast("bigint")).alias(
                "old_revenue"
            ),
            sum_cents_as_money(line_total_cents("new_price").cast("bigint")).alias(
                "new_revenue"
            ),
        )
    )
    return (
        price_changes.join(restated, "product_id", "left")
        .fillna(0, ["sale_rows", "old_revenue", "new_revenue"])
        .select(
            "product_id",
            "old_price",
            "new_price",
            "sale_rows",
            "old_revenue",
            "new_revenue",
        )
        .withColumn("revenue_change", F.col("new_revenue") - F.col("old_revenue"))
    )
