"""A Parquet table with atomic commits.

Plain Parquet has no MERGE, and an interrupted overwrite loses the table. New rows are therefore staged in a
slot (a folder the current version doesn't use) and published by a small commit file that references it:

    <table>/slot-0/part=202401/*.parquet
    <table>/slot-1/part=202401/*.parquet
    <table>/_commits/0000000002.json        {"slots": {"202401": 1, ...}, ...}

Each write first claims an exclusive slot, so a commit publishes only its own rows. Concurrency is optimistic:
if two writes conflict, the second to commit fails. Superseded and abandoned slots are retained for
`retention_seconds` to protect active readers, after which later writes reuse them.

Streaming micro-batches are appended as merge-on-read patches, which supersede older rows with the same keys
and are periodically compacted into the base table. Commit files must never be deleted.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeflow.toolkit import folders
from storeflow.toolkit.distinct import find_groups_with_keys
from storeflow.toolkit.frames import read_parquet_or_empty, union_by_name
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import estimated_bytes, fits_broadcast

RETENTION_SECONDS = 6 * 3600
# Above MAX_PATCHES, patches are compacted into one, or into the base table once they reach FOLDED_SHARE of its size.
MAX_PATCHES = 24
FOLDED_SHARE = 0.25

_PARTITION_COLUMN = "part"
_TOMBSTONE_COLUMN = "gone"
_SMALL_FILE_BYTES = 16 << 20
_SMALL_FILES_PER_PARTITION = 4


@dataclass(frozen=True)
class PartitionSpec:
    """A partitioning scheme, defined by an integer SQL expression over one column."""

    column: str | None = None
    expression: str = "0"

    @staticmethod
    def by_month(column: str) -> PartitionSpec:
        """Partition by month (yyyyMM). Null dates go to partition 0."""
        return PartitionSpec(
            column, f"coalesce(year({column}) * 100 + month({column}), 0)"
        )

    @staticmethod
    def month_partition(month_index: int) -> int:
        year, month_offset = divmod(month_index, 12)
        return year * 100 + month_offset + 1

    @staticmethod
    def by_hash(column: str, buckets: int) -> PartitionSpec:
        return (
            PartitionSpec(column, f"pmod(xxhash64({column}), {buckets})")
            if buckets > 1
            else PartitionSpec()
        )

    @property
    def partition(self) -> Column:
        return F.expr(self.expression)

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of `rows`: at most one per calendar month or bucket."""
        if self.column is None:
            return {0}
        return {row[0] for row in rows.select(self.partition).distinct().collect()}


@dataclass(frozen=True)
class TableVersion:
    """One version of a table: the slot of each partition, plus the writer's commit metadata (`notes`).

    `patches` lists additional slots, oldest first, whose rows replace earlier ones by `key`. `retired`
    maps each unused slot to the time it was retired, in epoch seconds.
    """

    number: int = 0
    layout: PartitionSpec = PartitionSpec()
    slots: dict[int, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    patches: Sequence[int] = ()
    key: Sequence[str] = ()
    retired: dict[int, float] = field(default_factory=dict)

    @property
    def used_slots(self) -> set[int]:
        return {*self.slots.values(), *self.patches}


class StoredTable:
    """A versioned table at `location`. A write's `notes` are committed with it and carried into later versions.

    `layout` defaults to the table's existing layout. If it differs, the next write repartitions the table.
    `on_commit` is called with the table after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        layout: PartitionSpec | None = None,
        on_commit: Callable[[StoredTable], None] | None = None,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.location = str(location)
        self.schema = schema
        self.layout = layout or self.latest().layout
        self._on_commit = on_commit
        self._retention_seconds = retention_seconds

    def exists(self) -> bool:
        return folders.exists(self.spark, self._commit_file(1))

    def latest(self) -> TableVersion:
        """Return the current version. Uses binary search, since a stream produces too many commits to list."""
        number, step = 0, 1
        while folders.exists(self.spark, self._commit_file(step)):
            number, step = step, step * 2
        if not number:
            return TableVersion()
        step = number
        while step := step // 2:
            if folders.exists(self.spark, self._commit_file(number + step)):
                number += step
        entry = json.loads(folders.read_text(self.spark, self._commit_file(number)))
        slots = {int(partition): slot for partition, slot in entry["slots"].items()}
        retired = {int(slot): since for slot, since in entry.get("retired", {}).items()}
        patches = tuple(entry.get("patches", ()))
        key = tuple(entry.get("key", ()))
        return TableVersion(
            number,
            PartitionSpec(**entry["layout"]),
            slots,
            entry["notes"],
            patches,
            key,
            retired,
        )

    def as_sql(self) -> str:
        """Build a SELECT over the current version, with the declared columns and types, for use in a view."""
        fields = StructType.fromDDL(self.schema)
        typed_nulls = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in fields
        )
        selects = [f"SELECT {typed_nulls} WHERE false"]
        current = self.latest()
        columns = ", ".join(fields.names)

        def slot_source(slot: int) -> str:
            return f"parquet.`{folders.qualify_path(self.spark, self._slot_folder(slot)).replace('`', '``')}`"

        for slot in sorted(set(current.slots.values())):
            partitions = ", ".join(
                str(partition)
                for partition in current.slots
                if current.slots[partition] == slot
            )
            selects.append(
                f"SELECT {columns} FROM {slot_source(slot)} WHERE {_PARTITION_COLUMN} IN ({partitions})"
            )
        base_sql = " UNION ALL ".join(selects)
        if not current.patches:
            return base_sql
        patch_selects = [
            f"SELECT *, {i} AS turn FROM {slot_source(slot)}"
            for i, slot in enumerate(current.patches)
        ]
        patch_sql = " UNION ALL ".join(patch_selects)
        key = ", ".join(current.key)
        return f"""
            WITH patch AS (SELECT it.* FROM (SELECT max_by(struct(*), turn) it FROM ({patch_sql}) GROUP BY {key}))
            SELECT {columns} FROM ({base_sql}) ANTI JOIN (SELECT struct({key}) it FROM patch) ON struct({key}) = it
            UNION ALL SELECT {columns} FROM patch WHERE NOT {_TOMBSTONE_COLUMN}"""

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version, or only `partitions`. If superseded, it stays readable for the retention period."""
        current = self.latest()
        rows = self._unpatched(
            current, partitions if current.layout == self.layout else None
        )
        if current.patches:
            rows = _apply_patch(
                rows,
                _latest_patch_rows(self._patches(current), current.key),
                current.key,
            )
        return (
            rows
            if partitions is None
            else rows.filter(self.layout.partition.isin(list(partitions)))
        )

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self.commit(TableVersion(1, self.layout))

    def replace(
        self, rows: DataFrame, partitions: Collection[int] | None = None, **notes
    ) -> None:
        """Atomically overwrite the table, or only `partitions`, with `rows`. See `stage`."""
        self.commit(
            self.stage(rows, partitions, regroup=self.layout.column is not None),
            **notes,
        )

    def merge(
        self, changes: DataFrame, key: Sequence[str], delete: Column | None = None
    ) -> None:
        """Atomically merge `changes` into the table by `key`. See `stage_merge`."""
        self.commit(self.stage_merge(changes, key, delete))

    def update(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(changes, their existing rows)`."""
        affected = self.layout.partitions_of(changes)
        number = self.latest().number + 1
        staged = self.stage(
            merge_fn(changes, self.read(affected)),
            affected,
            regroup=self.layout.column is not None,
        )
        # Base the commit number on the version that was read, so a concurrent commit can't be lost.
        self.commit(replace(staged, number=number), **notes)

    def patch(
        self,
        changes: DataFrame,
        key: Sequence[str],
        delete: Column | None = None,
        **notes,
    ) -> None:
        """Like `merge`, but usually without reading or rewriting existing rows, so cost scales with the changes."""
        if changes.isEmpty():
            return
        current = self.latest()
        is_deleted = F.lit(False) if delete is None else delete
        changes = changes.withColumn(_TOMBSTONE_COLUMN, is_deleted).to(
            StructType.fromDDL(self._patch_schema)
        )
        patch_slots = current.patches
        if patch_slots and tuple(key) != current.key:
            raise ValueError(f"The table's patches are keyed by {current.key}")
        if len(patch_slots) >= MAX_PATCHES:
            base_df = self._unpatched(current)
            patches = self._patches(current)
            changes = _latest_patch_rows([*patches, changes], key)
            patch_slots = ()
            if sum(map(estimated_bytes, patches)) >= FOLDED_SHARE * estimated_bytes(
                base_df
            ):
                compacted = self.stage(
                    _apply_patch(base_df, changes, key), regroup=True
                )
                return self.commit(
                    replace(compacted, number=current.number + 1), **notes
                )
        slot = self._claim(current)
        changes.write.mode("overwrite").parquet(self._slot_folder(slot))
        self.commit(
            replace(
                current,
                number=current.number + 1,
                patches=(*patch_slots, slot),
                key=tuple(key),
            ),
            **notes,
        )

    def stage(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        regroup: bool = False,
        owner: str | None = None,
    ) -> TableVersion:
        """Stage the next version, with `rows` replacing the whole table or only `partitions`.

        A listed partition that receives no rows is dropped; files in unlisted partitions are untouched.
        Nothing is visible to readers until `commit`. `regroup` adds a shuffle that reduces the number
        of files per partition; it is unnecessary if the rows are already roughly clustered by partition.
        A write with an `owner` overwrites anything staged by an interrupted write with the same owner.
        """
        current = self.latest()
        unchanged_slots = {}
        if (
            partitions is not None
            and current.layout == self.layout
            and not current.patches
        ):
            unchanged_slots = {
                part: slot
                for part, slot in current.slots.items()
                if part not in partitions
            }
        elif partitions is not None and current.used_slots:
            rows = (
                self.read()
                .filter(~self.layout.partition.isin(list(partitions)))
                .unionByName(rows)
            )
            regroup = True
        slot = self._claim(current, owner)
        written_slots = dict.fromkeys(self._write(rows, slot, regroup), slot)
        if conflicts := written_slots.keys() & unchanged_slots.keys():
            raise ValueError(
                f"Rows fall in partitions that weren't to be replaced: {sorted(conflicts)}"
            )
        return TableVersion(
            current.number + 1,
            self.layout,
            unchanged_slots | written_slots,
            current.notes,
        )

    def stage_merge(
        self,
        changes: DataFrame,
        key: Sequence[str],
        delete: Column | None = None,
        owner: str | None = None,
    ) -> TableVersion:
        """Stage an upsert of `changes` by `key`.

        `changes` must have one row per key and is read several times. Rows where `delete` is true
        delete their matches and are not inserted. Only the affected partitions are rewritten.
        """
        keys = changes.select(*key)
        number = self.latest().number + 1
        affected = self.layout.partitions_of(changes)
        if self.layout.column not in (None, *key):
            affected |= {
                row.group
                for row in find_groups_with_keys(
                    self.read(), self.layout.partition, keys
                ).collect()
            }
        existing_df = self.read(affected)
        upserts_df = changes if delete is None else changes.filter(~delete)
        # The generated ids are deterministic for a scan, and spread even identical rows across tasks.
        unchanged_df = join_dimension(
            existing_df,
            keys,
            key,
            "left_anti",
            spread_by=[F.monotonically_increasing_id()],
        )
        merged_df = unchanged_df.unionByName(upserts_df.select(existing_df.columns))
        # A broadcast join preserves the existing rows' partitioning, but every merge adds small files.
        max_files = (
            len(affected) * _SMALL_FILES_PER_PARTITION
            + estimated_bytes(existing_df) // _SMALL_FILE_BYTES
        )
        regroup = not fits_broadcast(keys) or len(existing_df.inputFiles()) > max_files
        return replace(self.stage(merged_df, affected, regroup, owner), number=number)

    def commit(self, version: TableVersion, **notes) -> None:
        """Publish a staged version. Fails if another version was committed since it was staged."""
        current = self.latest()
        retired = current.retired | dict.fromkeys(
            [*current.used_slots, *self._claims(version.number)], time.time()
        )
        retired = {
            slot: since
            for slot, since in retired.items()
            if slot not in version.used_slots
        }
        entry = asdict(version) | {
            "notes": version.notes | notes,
            "schema": self.schema,
            "retired": retired,
        }
        folders.create_text_atomically(
            self.spark, self._commit_file(version.number), json.dumps(entry)
        )
        if self._on_commit:
            self._on_commit(self)

    def _claim(self, current: TableVersion, owner: str | None = None) -> int:
        """Claim a slot for the version after `current`: the one `owner` already holds, or the lowest free one."""
        for slot, claim_file in self._claims(current.number + 1).items():
            if folders.read_text(self.spark, claim_file) == owner:
                return slot
        retained = {
            slot
            for slot, since in current.retired.items()
            if time.time() - since < self._retention_seconds
        }
        unavailable = current.used_slots | retained
        for slot in (slot for slot in count() if slot not in unavailable):
            with suppress(FileExistsError):
                claim_file = folders.join(
                    self._claim_folder(current.number + 1), str(slot)
                )
                folders.create_text_atomically(
                    self.spark, claim_file, owner or uuid.uuid4().hex
                )
                return slot

    def _claims(self, number: int) -> dict[int, str]:
        """Map each slot claimed for a version to the claim file that records its owner."""
        folder = self._claim_folder(number)
        names = folders.list_child_names(self.spark, folder)
        return {
            int(name): folders.join(folder, name) for name in names if name.isdigit()
        }

    def _unpatched(
        self, version: TableVersion, partitions: Collection[int] | None = None
    ) -> DataFrame:
        selected = [
            (part, slot)
            for part, slot in sorted(version.slots.items())
            if partitions is None or part in partitions
        ]
        paths = [
            folders.join(self._slot_folder(slot), f"{_PARTITION_COLUMN}={part}")
            for part, slot in selected
        ]
        return read_parquet_or_empty(self.spark, paths, self.schema)

    def _patches(self, version: TableVersion) -> list[DataFrame]:
        return [
            self.spark.read.schema(self._patch_schema).parquet(self._slot_folder(slot))
            for slot in version.patches
        ]

    @property
    def _patch_schema(self) -> str:
        return f"{self.schema}, {_TOMBSTONE_COLUMN} boolean"

    def _claim_folder(self, number: int) -> str:
        return folders.join(self.location, "_claims", f"{number:010d}")

    def _commit_file(self, number: int) -> str:
        return folders.join(self.location, "_commits", f"{number:010d}.json")

    def _slot_folder(self, slot: int) -> str:
        return folders.join(self.location, f"slot-{slot}")

    def _write(self, rows: DataFrame, slot: int, regroup: bool) -> list[int]:
        """Cast the rows to the declared schema, write them to a slot and return the non-empty partitions."""
        slot_path = self._slot_folder(slot)
        rows = rows.to(StructType.fromDDL(self.schema)).withColumn(
            _PARTITION_COLUMN, self.layout.partition
        )
        if regroup:
            # Unlike `repartition`, the rebalance hint splits a skewed partition across multiple tasks.
            rows = (
                rows.hint("rebalance", _PARTITION_COLUMN)
                if self.layout.column
                else rows.hint("rebalance")
            )
        rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(_PARTITION_COLUMN).parquet(slot_path)
        names = folders.list_child_names(self.spark, slot_path)
        return [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]


def _latest_patch_rows(patches: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return each key's row from the latest patch that contains it."""
    union_df = union_by_name(
        patch_df.withColumn("turn", F.lit(i)) for i, patch_df in enumerate(patches)
    )
    return (
        union_df.groupBy(*key)
        .agg(F.max_by(F.struct(*patches[0].columns), "turn").alias("it"))
        .select("it.*")
    )


def _apply_patch(
    base_df: DataFrame, patch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    # Wrap the join key in a struct to make the comparison null-safe.
    keys = patch_df.select(F.struct(*key).alias("patched"))
    unchanged_df = base_df.join(keys, F.struct(*key) == F.col("patched"), "left_anti")
    return unchanged_df.unionByName(
        patch_df.filter(~F.col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
    )
