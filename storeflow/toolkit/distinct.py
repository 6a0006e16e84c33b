"""Exact distinct counts and duplicate detection that shuffle bitmaps instead of IDs.

IDs are packed into 64-bit words before the shuffle. POS terminals number their sales sequentially,
so a task's IDs occupy few words and the shuffle shrinks by up to 64x. Sparse IDs take one word each,
which costs about the same as Spark's `count_distinct`. The results are the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.session import shuffle_partitions
from storeflow.toolkit.frames import has_null
from storeflow.toolkit.lookup import (
    SAMPLE_FRACTION,
    is_in_keys,
    join_dimension,
    sample_key_counts,
)
from storeflow.toolkit.scratch import Scratch, fits_broadcast

# Target and maximum number of IDs packed per task after the shuffle, counting each ID once per level.
IDS_PER_TASK = 1_000_000
MAX_IDS_PER_TASK = 10_000_000

_WORD_SHIFT = 6
_WORD_SIZE = 1 << _WORD_SHIFT


def count_distinct(
    rows: DataFrame,
    by: Sequence[str],
    ids: Mapping[str, str],
    sums: Mapping[str, Column],
    *,
    levels: Sequence[str] = (),
    interleaved: bool = False,
) -> DataFrame:
    """Count the distinct non-null values of each `ids` column and compute the `sums` for each group.

    Both mappings are keyed by output column name. Data is shuffled by group and bitmap word, so
    even a group with a third of all rows does not cause skew.

    `levels` are columns of the same type that each subdivide the groups independently. If given, the result
    has one row per group, `depth` (the index of the level column) and `place` (its value).

    Set `interleaved` if the groups share one ID sequence, as stores do. Their bitmaps are sparse, so map-side
    aggregation would hold almost one word per input row. Unless the input is small enough to broadcast, such
    IDs are packed after the shuffle, with the partition count scaled to the number of IDs.
    """
    id_index, value = F.col("_kind"), F.col("_id")
    exploded_df = rows.select(
        *by,
        *levels,
        *(expr.alias(name) for name, expr in sums.items()),
        F.posexplode(F.array(*ids.values())).alias("_kind", "_id"),
    )
    # Each row is exploded once per ID column, so sum only the first copy to avoid double counting.
    sum_exprs = {name: F.when(id_index == 0, F.col(name)) for name in sums}
    bits_df = exploded_df.withColumns(
        {"_word": _word(value), "_bit": _bit(value), **sum_exprs}
    ).drop("_id")
    if use_salting := interleaved and not fits_broadcast(rows):
        bits_df = _repartition_with_salt(
            bits_df, [*by, "_kind", "_word"], max(len(levels), 1)
        )
    if levels:
        bits_df = bits_df.select(
            "*", F.posexplode(F.array(*levels)).alias("depth", "place")
        )
        by = [*by, "depth", "place"]

    totals = [F.sum(name).alias(name) for name in sums]
    if use_salting:
        partial_df = _count_salted(bits_df, [*by, "_kind"], totals)
    else:
        partial_df = bits_df.groupBy(*by, id_index, "_word").agg(
            F.bit_count(F.bit_or("_bit")).alias("_ids"), *totals
        )
    counts = [
        F.coalesce(F.sum(F.when(id_index == index, F.col("_ids"))), F.lit(0))
        for index in range(len(ids))
    ]
    return partial_df.groupBy(*by).agg(
        *(count.alias(name) for name, count in zip(ids, counts)), *totals
    )


def flag_possible_duplicates(
    rows: DataFrame, key: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add `may_repeat`, true for every row with a duplicated, fully non-null key, plus a few false positives."""
    return with_duplicate_flag(rows, key, build_duplicate_bitmap(rows, key, scratch))


def build_duplicate_bitmap(
    rows: DataFrame, key: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Build a bitmap of candidate duplicate keys.

    A bit set in a word's OR but not in its XOR occurred an even number of times. If counting those
    bits twice and the other set bits once matches the word's row count, they are its only duplicates.
    Otherwise every key in the word is flagged.
    """
    word_key = _word_key(key)
    bits_df = _with_bitmap_position(rows.select(*key).filter(~has_null(key)), key)
    seen_bits = F.bit_or("_bit")
    even_bits = seen_bits.bitwiseXOR(F.bit_xor("_bit"))
    candidates = F.when(
        F.count("*") == F.bit_count(seen_bits) + F.bit_count(even_bits), even_bits
    ).otherwise(seen_bits)
    return scratch.measured(
        bits_df.groupBy(word_key).agg(candidates.alias("_marks")).filter("_marks != 0")
    )


def with_duplicate_flag(
    rows: DataFrame, key: Sequence[str], bitmap_df: DataFrame
) -> DataFrame:
    """Add `may_repeat` using the output of `build_duplicate_bitmap`.

    The rows are shuffled unless the bitmap is small enough to broadcast.
    """
    df = join_dimension(
        _with_bitmap_position(rows, key),
        bitmap_df,
        _word_key(key),
        spread_by=rows.columns,
    )
    return df.select(
        *rows.columns,
        F.coalesce(_bits_overlap("_marks", "_bit"), F.lit(False)).alias("may_repeat"),
    )


def find_groups_with_keys(rows: DataFrame, group: Column, keys: DataFrame) -> DataFrame:
    """Return the distinct `group` values of rows that match `keys`, whose columns form the join key."""
    key = keys.columns
    word_key = _word_key(keys.columns)
    groups_df = rows.select(group.alias("group"), *key)
    if fits_broadcast(keys):
        return groups_df.join(keys, key, "left_semi").select("group").distinct()
    bitmap_df = (
        _with_bitmap_position(groups_df, key)
        .groupBy("group", *word_key)
        .agg(F.bit_or("_bit").alias("_held"))
    )
    lookup_df = (
        _with_bitmap_position(keys, key)
        .groupBy(word_key)
        .agg(F.bit_or("_bit").alias("_wanted"))
    )
    return (
        bitmap_df.join(lookup_df, word_key)
        .filter(_bits_overlap("_held", "_wanted"))
        .select("group")
        .distinct()
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`, ignoring keys that contain nulls."""
    return (
        rows.filter(~has_null(key))
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def _repartition_with_salt(
    bits_df: DataFrame, key: Sequence[str], levels: int
) -> DataFrame:
    """Repartition by `key` and `_salt`, sizing the partitions for each row to be counted `levels` times.

    Rows with a null ID or a skewed key (more than half a task's rows) are salted by input partition ID.
    All other rows get a null salt. Sampling only affects the partitioning, not the counts.
    """
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    sample_size, counts = sample_key_counts(bits_df.select(*key), hash_sql)
    num_tasks = _task_count(
        bits_df.sparkSession, sample_size / SAMPLE_FRACTION * levels
    )
    skewed_keys = [
        key_hash
        for key_hash, count in counts.items()
        if count > max(sample_size / num_tasks / 2, 1)
    ]
    salt = F.when(
        F.col("_word").isNull() | is_in_keys(hash_sql, skewed_keys),
        F.spark_partition_id(),
    )
    return bits_df.withColumn("_salt", salt).repartition(num_tasks, *key, "_salt")


def _task_count(spark: SparkSession, ids: float) -> int:
    """Return the number of shuffle tasks for an estimated ID count.

    Above the bypass merge threshold a shuffle sorts its rows in memory, so tasks are allowed to
    grow to MAX_IDS_PER_TASK before the task count exceeds that threshold.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    target_tasks = max(math.ceil(ids / IDS_PER_TASK), shuffle_partitions(spark))
    return max(
        min(target_tasks, bypass_threshold), math.ceil(ids / MAX_IDS_PER_TASK), 1
    )


def _count_salted(
    bits_df: DataFrame, by: Sequence[str], totals: Sequence[Column]
) -> DataFrame:
    """Return partial counts (`_ids`) that can be summed per group. Only salted words are merged before counting."""
    partial_df = bits_df.groupBy(*by, "_word", "_salt").agg(
        F.bit_or("_bit").alias("_bits"), *totals
    )
    is_salted = F.col("_salt").isNotNull()
    id_count = F.coalesce(
        F.sum(F.when(~is_salted, F.bit_count("_bits"))), F.bit_count(F.bit_or("_bits"))
    )
    return partial_df.groupBy(*by, F.when(is_salted, F.col("_word"))).agg(
        id_count.alias("_ids"), *totals
    )


def _with_bitmap_position(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the word index (`_word`) and bit mask (`_bit`) of the last key column, which must be an integer or date."""
    value = (
        F.unix_date(key[-1]) if dict(rows.dtypes)[key[-1]] == "date" else F.col(key[-1])
    )
    return rows.withColumns({"_word": _word(value), "_bit": _bit(value)})


def _word_key(key: Sequence[str]) -> list[str]:
    return [*key[:-1], "_word"]


def _bits_overlap(left_col: str, right_col: str) -> Column:
    return F.col(left_col).bitwiseAND(F.col(right_col)) != 0


def _word(value: Column) -> Column:
    return F.shiftright(value.cast("bigint"), _WORD_SHIFT)


def _bit(value: Column) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        value.bitwiseAND(_WORD_SIZE - 1).cast("int"),
    )
