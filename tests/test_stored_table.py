"""Check that StoredTable writes are atomic and avoid unnecessary file rewrites."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from storeflow.session import temporary_settings
from storeflow.sources import stored_table
from storeflow.sources.stored_table import PartitionSpec, StoredTable
from tests.support import assert_tables_equal, to_tuples, to_multiset

SCHEMA = "id bigint, day date, note string"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 9) for month in (1, 2, 3))
INITIAL_ROWS = [
    (1, JANUARY, "a"),
    (2, FEBRUARY, "b"),
    (3, MARCH, "c"),
    (None, None, "d"),
]


@pytest.fixture
def table(spark, frame, tmp_path):
    monthly_table = StoredTable(spark, tmp_path, SCHEMA, PartitionSpec.by_month("day"))
    monthly_table.replace(frame(SCHEMA, INITIAL_ROWS))
    return monthly_table


def test_failed_write_leaves_table_unchanged(table, frame):
    failing_col = F.when(F.col("id") == 2, F.raise_error("lost")).otherwise("new")
    with pytest.raises(PySparkException, match="lost"):
        table.replace(table.read().withColumn("note", failing_col))
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)


def test_uncommitted_rows_are_invisible_and_discarded_on_retry(table, frame, tmp_path):
    table.stage(frame(SCHEMA, [(8, "2030-01-01", "abandoned")]), owner="night")
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)
    table.commit(table.stage(frame(SCHEMA, [(9, MARCH, "z")]), owner="night"))
    assert to_tuples(table.read()) == [(9, MARCH, "z")]
    assert not list(tmp_path.rglob("part=203001"))


def test_merge_moves_rows_between_partitions_without_rewriting_unaffected_files(
    table, frame
):
    unaffected_files = set(table.read([202403, 0]).inputFiles())
    table.merge(frame(SCHEMA, [(1, FEBRUARY, None), (4, FEBRUARY, "e")]), ["id"])
    assert to_multiset(table.read()) == to_multiset(
        [(1, FEBRUARY, None), (4, FEBRUARY, "e"), *INITIAL_ROWS[1:]]
    )
    assert len(unaffected_files) == 2 and unaffected_files < set(
        table.read().inputFiles()
    )


def test_merge_deletes_rows_matching_condition(table, frame):
    table.merge(
        frame(SCHEMA, [(1, JANUARY, "gone"), (7, MARCH, "gone")]),
        ["id"],
        delete=F.col("note") == "gone",
    )
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS[1:])


def test_snapshot_remains_readable_after_later_commits(table, frame):
    snapshot_df = table.read()
    for rows in ([], INITIAL_ROWS[:1], INITIAL_ROWS[1:], []):
        table.replace(frame(SCHEMA, rows))
    assert (
        to_multiset(snapshot_df) == to_multiset(INITIAL_ROWS) and table.read().isEmpty()
    )


def test_superseded_and_abandoned_slots_are_reused_after_retention_period(
    spark, table, frame, tmp_path
):
    table = StoredTable(spark, table.location, SCHEMA, retention_seconds=0)
    for _ in range(3):
        table.replace(frame(SCHEMA, INITIAL_ROWS))
    assert len(list(tmp_path.glob("slot-*"))) == 2
    table.stage(frame(SCHEMA, [(8, "2030-01-01", "abandoned")]))
    for _ in range(2):
        table.replace(frame(SCHEMA, INITIAL_ROWS))
    assert not list(tmp_path.rglob("part=203001"))


def test_commit_is_isolated_from_concurrently_staged_write(table, frame):
    first_version, second_version = (
        table.stage(frame(SCHEMA, [(row_id, MARCH, "z")])) for row_id in (10, 20)
    )
    table.commit(first_version)
    with pytest.raises(FileExistsError):
        table.commit(second_version)
    assert to_tuples(table.read()) == [(10, MARCH, "z")]


def test_update_fails_on_concurrent_modification(table, frame):
    def merge_with_concurrent_write(changes_df, stored_df):
        table.replace(frame(SCHEMA, [(7, MARCH, "first")]))
        return stored_df.union(changes_df)

    with pytest.raises(FileExistsError):
        table.update(frame(SCHEMA, [(8, MARCH, "late")]), merge_with_concurrent_write)
    assert to_tuples(table.read()) == [(7, MARCH, "first")]


@pytest.mark.parametrize("folded_share", [0, 1000], ids=["folded", "combined"])
def test_patches_match_merge_results_and_are_compacted(
    spark, table, frame, monkeypatch, folded_share
):
    monkeypatch.setattr(stored_table, "MAX_PATCHES", 2)
    monkeypatch.setattr(stored_table, "FOLDED_SHARE", folded_share)
    initial_files = set(table.read().inputFiles())
    for change in (
        (1, MARCH, "x"),
        (2, MARCH, "gone"),
        (1, FEBRUARY, "y"),
        (5, MARCH, "new"),
    ):
        table.patch(frame(SCHEMA, [change]), ["id"], delete=F.col("note") == "gone")
    expected = [(1, FEBRUARY, "y"), (5, MARCH, "new"), *INITIAL_ROWS[2:]]
    assert (
        to_multiset(table.read())
        == to_multiset(spark.sql(table.as_sql()))
        == to_multiset(expected)
    )
    assert len(table.latest().patches) <= 2 and (
        initial_files < set(table.read().inputFiles())
    ) == (folded_share > 0)
    table.merge(frame(SCHEMA, [(1, FEBRUARY, "merged")]), ["id"])
    assert to_multiset(table.read()) == to_multiset(
        [(1, FEBRUARY, "merged"), *expected[1:]]
    )


def test_repeated_small_merges_keep_all_rows_and_limit_file_count(
    spark, frame, tmp_path
):
    table = StoredTable(spark, tmp_path, SCHEMA)
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "1000"}):
        for batch in range(1, 12):
            table.merge(frame(SCHEMA, [(batch, MARCH, "new")]), ["id"])
            assert table.latest().number == batch
    assert table.read().count() == 11
    assert len(table.read().inputFiles()) <= 5


def test_replace_rejects_rows_outside_target_partitions(table, frame):
    with pytest.raises(ValueError, match="202403"):
        table.replace(frame(SCHEMA, [(5, MARCH, "stray")]), partitions=[202401])


def test_commit_rejects_stale_version(table, frame):
    stale_version = table.stage(frame(SCHEMA, []))
    table.replace(frame(SCHEMA, INITIAL_ROWS[:1]))
    with pytest.raises(FileExistsError):
        table.commit(stale_version)


def test_partition_spec_persists_until_changed_by_write(spark, table, frame):
    assert StoredTable(spark, table.location, SCHEMA).layout == table.layout
    rebucketed = StoredTable(
        spark, table.location, SCHEMA, PartitionSpec.by_hash("id", 4)
    )
    rebucketed.merge(frame(SCHEMA, [(1, JANUARY, "new")]), ["id"])
    assert to_multiset(rebucketed.read()) == to_multiset(
        [(1, JANUARY, "new"), *INITIAL_ROWS[1:]]
    )
    assert set(rebucketed.latest().slots) <= set(range(4))


def test_sql_reads_only_current_version(spark, table, frame):
    table.merge(frame(SCHEMA, [(2, FEBRUARY, "new")]), ["id"])
    assert_tables_equal(spark.sql(table.as_sql()), table.read())
