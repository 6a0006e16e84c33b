"""Exact ranks, running totals and order statistics, without sorting a whole group in one task.

An unpartitioned window, or Spark's exact `percentile`, moves all values to one task. This module
range partitions the rows and sorts within each partition instead. A row's rank is its position in
its partition plus the row counts of the preceding partitions, so only those counts go to one task.

The sort order must end with a unique tiebreaker column. This spreads ties across partitions and
keeps row numbering deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import materialize, measured


def select_rows_at_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    get_positions: Callable[[Column], Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows at the given zero-based positions in each `by` group, sorted by `order_by`.

    `get_positions` maps a group's size to the positions to select. The result adds `pick`, the
    index of the row's position in that list, and `size`, the size of its group.
    """
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    offsets_df = _partition_offsets(sorted_df, by, {"rows": F.count("*")})
    local_offset = F.col("position") - F.col("rows_before")
    targets_df = (
        offsets_df.select(
            "*",
            F.posexplode(F.array(*get_positions(F.col("rows_total")))).alias(
                "pick", "position"
            ),
        )
        .filter((local_offset >= 0) & (local_offset < F.col("rows")))
        .select(
            (F.col("first_serial") + local_offset).alias("serial"),
            "pick",
            F.col("rows_total").alias("size"),
        )
    )
    # The join key is unique, so the join can't be skewed. Spark broadcasts `targets_df` if it is small.
    return sorted_df.join(measured(targets_df), "serial").drop("serial", "block")


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Add each row's one-based `position`, the inclusive `running_total` of `column`, and the `grand_total`."""
    sorted_df = _range_partition_and_sort(df, order_by)
    stats_df = _partition_offsets(
        sorted_df, (), {"rows": F.count("*"), "value": F.sum(column)}
    )
    offsets_df = measured(
        stats_df.select(
            "block", "first_serial", "rows_before", "value_before", "value_total"
        )
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_dimension(sorted_df, offsets_df, "block", "inner").select(
        *df.columns,
        (F.col("rows_before") + F.col("serial") - F.col("first_serial") + 1).alias(
            "position"
        ),
        (F.col("value_before") + F.sum(column).over(running_window)).alias(
            "running_total"
        ),
        F.col("value_total").alias("grand_total"),
    )


def with_lag_and_lead(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Add each row's one-based `position` in its group, and the `previous` and `next` values of `column`.

    The `by` columns must not contain nulls.
    """
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    keys = [*by, "block"]
    # Only the first and last group in a partition can span a partition boundary.
    boundary_groups = F.array_distinct(
        F.array(*(agg(F.struct(*keys), "serial") for agg in (F.min_by, F.max_by)))
    )
    boundaries_df = measured(
        sorted_df.groupBy("block")
        .agg(boundary_groups.alias("ends"))
        .select(F.inline("ends"))
    )
    stats_df = (
        join_dimension(sorted_df, boundaries_df, keys, "inner")
        .groupBy(keys)
        .agg(
            F.count("*").alias("rows"),
            F.min_by(column, "serial").alias("first"),
            F.max_by(column, "serial").alias("last"),
        )
    )
    group_window = Window.partitionBy(*by).orderBy("block")
    local_window = Window.partitionBy(keys).orderBy("serial")
    offsets_df = stats_df.select(
        *keys,
        (F.sum("rows").over(group_window) - F.col("rows")).alias("rows_before"),
        F.lag("last").over(group_window).alias("before"),
        F.lead("first").over(group_window).alias("after"),
    )
    row_number = F.row_number().over(local_window)
    is_last = F.lead("serial").over(local_window).isNull()
    return join_dimension(sorted_df, measured(offsets_df), keys).select(
        *df.columns,
        (F.zeroifnull("rows_before") + row_number).alias("position"),
        F.when(row_number == 1, F.col("before"))
        .otherwise(F.lag(column).over(local_window))
        .alias("previous"),
        F.when(is_last, F.col("after"))
        .otherwise(F.lead(column).over(local_window))
        .alias("next"),
    )


def floor_position(size: Column, numerator: int, denominator: int) -> Column:
    """Compute floor((size - 1) * numerator / denominator) using integer arithmetic."""
    return F.call_function("div", (size - 1) * numerator, F.lit(denominator))


def ceil_position(size: Column, numerator: int, denominator: int) -> Column:
    """Compute ceil((size - 1) * numerator / denominator) using integer arithmetic."""
    return F.call_function(
        "div", (size - 1) * numerator + denominator - 1, F.lit(denominator)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort `df` into range partitions, adding the partition ID (`block`) and consecutive row IDs in it (`serial`).

    Range boundaries are resampled each time a plan runs, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = sorted_df.withColumns(
        {"block": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    return materialize(numbered_df)


def _partition_offsets(
    sorted_df: DataFrame, by: Sequence[str], sums: dict[str, Column]
) -> DataFrame:
    """Compute each sum per group and partition, plus `<sum>_before` (preceding partitions) and `<sum>_total` (all)."""
    stats_df = sorted_df.groupBy(*by, "block").agg(
        F.min("serial").alias("first_serial"),
        *(expr.alias(name) for name, expr in sums.items()),
    )
    group_window = Window.partitionBy(*by).orderBy("block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return stats_df.select(
        "*",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_before"
            )
            for name in sums
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sums),
    )
