"""Toolkit helpers match the equivalent built-in operations and distribute skewed keys across tasks."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from storeflow.session import temporary_settings, run_concurrently
from storeflow.toolkit import folders
from storeflow.toolkit.distinct import (
    count_distinct,
    find_groups_with_keys,
    flag_possible_duplicates,
)
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.ranking import (
    floor_position,
    select_rows_at_positions,
    with_running_total,
)
from storeflow.toolkit.scratch import (
    Scratch,
    fits_broadcast,
    materialize,
    shared_folder,
)
from tests.support import to_arrow_table, assert_tables_equal, to_tuples, to_multiset

HYPOTHESIS_SETTINGS = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
ID_STRATEGY = st.one_of(
    st.none(),
    st.integers(-70, 70),
    st.sampled_from([2**63 - 1, -(2**63), 2**32, 2**32 + 63]),
)


@pytest.fixture
def hot_facts(large_scale):
    """Return 30,000 skewed rows: a third with key 7, a third with a null key, and the rest spread over 1,000 keys."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return large_scale.range(30_000, numPartitions=12).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_scale, hot_facts, how):
    dimension_df = large_scale.range(500).select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("value")
    )
    actual_df = join_dimension(hot_facts, dimension_df, "key", how)
    assert_tables_equal(
        actual_df, hot_facts.join(dimension_df, "key", how).select(actual_df.columns)
    )


@pytest.mark.parametrize("hot", ["key = 7", "key IS NULL"])
def test_salted_join_distributes_hot_key_across_partitions(large_scale, hot_facts, hot):
    with temporary_settings(large_scale, {"spark.sql.shuffle.partitions": "12"}):
        joined_df = join_dimension(
            hot_facts,
            large_scale.range(500).select(
                F.col("id").alias("key"), F.lit(1).alias("v")
            ),
            "key",
        )
        partition_counts_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter(hot)
            .groupBy("task")
            .count()
        )
        assert max(count for _, count in to_tuples(partition_counts_df)) < 10_000 / 2


def test_fits_broadcast_requires_small_size_estimate(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**12))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            ID_STRATEGY,
            ID_STRATEGY,
            st.integers(-9, 9),
        ),
        max_size=60,
    )
)
def test_count_distinct_matches_python_set_sizes(frame, rows):
    df = frame("g string, x bigint, y bigint, n bigint", rows)
    expected = [
        (
            group,
            len({x for g, x, _, _ in rows if g == group} - {None}),
            len({y for g, _, y, _ in rows if g == group} - {None}),
            sum(n for g, _, _, n in rows if g == group),
        )
        for group in {row[0] for row in rows}
    ]
    assert to_multiset(
        count_distinct(df, ["g"], {"xs": "x", "ys": "y"}, {"n": F.col("n")})
    ) == to_multiset(expected)


def test_interleaved_count_distinct_counts_hot_key_once_per_level(hot_facts):
    df = hot_facts.selectExpr(
        "*",
        "id % 2 AS g",
        "0L AS whole",
        "nullif(id % 5, 0) AS part",
        "-id div 7 AS other",
    )
    id_columns = {"keys": "key", "others": "other"}
    levels = ["whole", "part"]
    with temporary_settings(df.sparkSession, {"spark.sql.shuffle.partitions": "12"}):
        actual_df = count_distinct(
            df, ["g"], id_columns, {"n": F.col("id")}, levels=levels, interleaved=True
        )
    grouped = df.select(
        "*", F.posexplode(F.array(*levels)).alias("depth", "place")
    ).groupBy("g", "depth", "place")
    builtin_counts = [
        F.count_distinct(column).alias(name) for name, column in id_columns.items()
    ]
    assert_tables_equal(actual_df, grouped.agg(*builtin_counts, F.sum("id").alias("n")))


@HYPOTHESIS_SETTINGS
@given(st.dictionaries(ID_STRATEGY, st.integers(1, 5), max_size=30))
def test_all_non_null_duplicate_keys_are_flagged(spark, frame, key_counts):
    df = frame(
        "id bigint", [(id,) for id, count in key_counts.items() for _ in range(count)]
    )
    with Scratch(spark) as scratch:
        flagged_rows = to_tuples(flag_possible_duplicates(df, ["id"], scratch))
    assert Counter(id for id, _ in flagged_rows) == key_counts
    assert all(
        may_repeat
        for id, may_repeat in flagged_rows
        if id is not None and key_counts[id] > 1
    )
    assert not any(may_repeat for id, may_repeat in flagged_rows if id is None)


def test_duplicate_key_does_not_flag_adjacent_keys(spark, frame):
    days = [date(1969, 12, 1) + timedelta(offset) for offset in range(100)]
    df = frame(
        "id bigint, day date",
        [(id, day) for id in (1, 2) for day in days] + [(2, days[5])],
    )
    with Scratch(spark) as scratch:
        flagged_df = flag_possible_duplicates(df, ["id", "day"], scratch).filter(
            "may_repeat"
        )
        assert to_tuples(flagged_df) == [(2, days[5], True)] * 2


def test_find_groups_with_keys_matches_exact_keys_only(either_scale):
    rows = [
        ("near", 4),
        ("near", 6),
        ("hit", 5),
        ("negative", -64),
        ("wrapped", 69),
        ("keyless", None),
        (None, 5),
    ]
    df = either_scale.createDataFrame(to_arrow_table("name string, id bigint", rows))
    keys_df = either_scale.createDataFrame(
        to_arrow_table("id bigint", [(5,), (-64,), (None,)])
    )
    assert to_multiset(
        find_groups_with_keys(df, F.col("name"), keys_df)
    ) == to_multiset([("hit",), ("negative",), (None,)])


def test_select_rows_at_positions_handles_ties_across_blocks(either_scale):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "a", "b", None]), rng.choice([5, 5, id % 40]), id)
        for id in range(700)
    ]
    df = either_scale.createDataFrame(
        to_arrow_table("g string, value int, id int", [*rows, ("lone", 1, 0)])
    )
    actual_df = select_rows_at_positions(
        df,
        ["value", "id"],
        lambda size: [floor_position(size, k, 4) for k in range(5)],
        by=["g"],
    )
    expected = [("lone", 1, 0, k, 1) for k in range(5)]
    for group in ("a", "b", None):
        group_rows = sorted(row[1:] for row in rows if row[0] == group)
        expected += [
            (group, *group_rows[(len(group_rows) - 1) * k // 4], k, len(group_rows))
            for k in range(5)
        ]
    assert to_multiset(
        actual_df.select("g", "value", "id", "pick", "size")
    ) == to_multiset(expected)


def test_running_total_matches_unpartitioned_window(either_scale):
    df = either_scale.range(500).withColumn("value", F.col("id") * 7 % 13)
    order_by = [F.desc("value"), "id"]
    window = Window.orderBy(*order_by)
    expected_df = df.withColumns(
        {
            "position": F.row_number().over(window),
            "running_total": F.sum("value").over(window),
            "grand_total": F.sum("value").over(Window.partitionBy()),
        }
    )
    assert_tables_equal(with_running_total(df, order_by, "value"), expected_df)


def test_scratch_cleans_up_only_its_own_directory(spark):
    shared_dir = Path(shared_folder(spark))
    materialized_df = materialize(spark.range(3))
    initial_paths = set(shared_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(5)).count() == 5
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths
    assert materialized_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_create_text_atomically_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    folders.create_text_atomically(spark, path, "première")
    with pytest.raises(FileExistsError):
        folders.create_text_atomically(spark, path, "second")
    assert folders.read_text(spark, path) == "première"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]
