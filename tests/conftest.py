"""Shared fixtures for Spark sessions and input directories."""

from __future__ import annotations

import pytest

from storeflow.session import build_session
from tests.messy_tables import generate_messy_tables
from tests.support import to_arrow_table, write_tables


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_log_dir):
    # Exclude query plan events: they would dominate the event log and no test reads them.
    plan_events = [
        "SQLExecutionStart",
        "SQLAdaptiveExecutionUpdate",
        "SQLAdaptiveSQLMetricUpdates",
    ]
    excluded_events = [
        f"org.apache.spark.sql.execution.ui.SparkListener{name}" for name in plan_events
    ]
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            [*excluded_events, "SparkListenerTaskStart"]
        ),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark):
    """Return a session that simulates large-scale plans: no automatic broadcasts and many small partitions.

    It also uses a time zone far from UTC, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(params=["spark", "large_scale"])
def either_scale(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(
        to_arrow_table(schema, rows), schema
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
