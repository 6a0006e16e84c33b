"""Skew-resistant many-to-one joins between fact and dimension tables.

A house account or a best seller can account for a third of all sales. A plain shuffle join would send
all of those rows to one task, and all rows with a null join key to another.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.session import shuffle_partitions
from storeflow.toolkit.scratch import fits_broadcast

# Once the most frequent keys are salted, no remaining key has more than about 1/MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 2000
SAMPLE_FRACTION = 0.01
# Streams can't be sampled and their skewed keys change over time, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 64

# Salt buckets are hash partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4
_SALT_COLUMN = "_salt"


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
    spread_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Join a fact table to a dimension (left, inner, semi or anti), preserving column order.

    A dimension under Spark's broadcast threshold is broadcast. Otherwise skewed keys are detected
    by sampling, their fact rows are salted across tasks, and only their dimension rows are
    replicated. Sampling affects the join plan but not the result. For streaming input, every key
    is treated as skewed.

    `keys_like` is a cheaper DataFrame with the same keys, to sample when `fact_df` is expensive to compute.
    The salt is derived from the input partition ID and, for a finer split, from `spread_by`. Those values
    should vary within a skewed key and must be deterministic across task retries.
    """
    on = [on] if isinstance(on, str) else list(on)
    dim_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in dim_df.columns if name not in on]
    )
    columns = fact_df.columns + dim_cols
    needs_shuffle = not fits_broadcast(dim_df)
    if needs_shuffle and fact_df.isStreaming:
        is_skewed = F.lit(True)
        num_salts = STREAM_SALT_BUCKETS
    elif needs_shuffle and (
        skewed_keys := _find_skewed_keys(
            fact_df if keys_like is None else keys_like, on
        )
    ):
        is_skewed = is_in_keys(_key_hash_sql(on), skewed_keys)
        num_salts = math.ceil(max(skewed_keys.values()) * _SALTS_PER_TASK)
    else:
        return fact_df.join(dim_df, on, how).select(columns)

    # Unlike a random salt, this is deterministic across task retries.
    salt = F.pmod(
        F.spark_partition_id().cast("bigint")
        + (F.hash(*spread_by) if spread_by else 0),
        num_salts,
    )
    salted_df = fact_df.withColumn(_SALT_COLUMN, F.when(is_skewed, salt).otherwise(0))
    salts = F.sequence(F.lit(0), F.when(is_skewed, num_salts - 1).otherwise(0))
    return salted_df.join(
        dim_df.withColumn(_SALT_COLUMN, F.explode(salts)), [*on, _SALT_COLUMN], how
    ).select(columns)


def sample_key_counts(df: DataFrame, hash_sql: str) -> tuple[int, dict[int, int]]:
    """Sample `df` and return the sample size and the counts of the most frequent `hash_sql` values."""
    sample_df = df.sample(SAMPLE_FRACTION, seed=1).selectExpr(f"{hash_sql} AS key")
    # The rollup's grand total has a null key and the largest count, so it is always within the limit.
    counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS + 1)
        .collect()
    )
    return counts.pop(None, 0), counts


def is_in_keys(hash_sql: str, keys: Collection[int]) -> Column:
    """Build an IN predicate as one SQL expression, which is much faster to construct than `isin` with many values."""
    return (
        F.expr(f"{hash_sql} IN ({', '.join(f'{key}L' for key in keys)})")
        if keys
        else F.lit(False)
    )


def _find_skewed_keys(df: DataFrame, on: list[str]) -> dict[int, float]:
    """Find keys with more than half a task's rows, and map each key's hash to its estimated size in tasks."""
    sample_size, counts = sample_key_counts(df.select(on), _key_hash_sql(on))
    rows_per_task = sample_size / shuffle_partitions(df.sparkSession)
    return {
        key: count / rows_per_task
        for key, count in counts.items()
        if count > max(rows_per_task / 2, 1)
    }


def _key_hash_sql(on: list[str]) -> str:
    """Return a SQL expression that hashes the join key, including null keys.

    Casting to string gives the same hash on both sides of the join, even if one is int and the other bigint.
    """
    return "xxhash64(" + ", ".join(f"string(`{name}`)" for name in on) + ")"
