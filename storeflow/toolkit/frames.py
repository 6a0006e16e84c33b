"""Helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def has_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in columns))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, this starts no Python workers."""
    structs = [
        F.struct(*(F.lit(value) for value in row)).cast(f"struct<{schema}>")
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
    )


def read_parquet_or_empty(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet data from `paths`, or return an empty DataFrame if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_df(spark, [], schema).limit(0)
    )
