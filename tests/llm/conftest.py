"""Fixtures for the text operator tests, which use low parallelism because their inputs are small."""

from __future__ import annotations

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import Rows, to_arrow_table

LOW_PARALLELISM_SETTINGS = {
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.leafNodeDefaultParallelism": 2,
}


def _dataframe_factory(spark, settings: dict[str, object]):
    session = spark.newSession()
    for name, value in (LOW_PARALLELISM_SETTINGS | settings).items():
        session.conf.set(name, value)

    def create_df(schema: str, rows: Rows):
        table = to_arrow_table(schema, rows)
        return session.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )

    return create_df


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return _dataframe_factory(spark, {})


@pytest.fixture(scope="session")
def large_frame(spark):
    """Return a factory like `frame`, with automatic broadcast joins disabled."""
    return _dataframe_factory(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
