"""Validate delivered rows against the constraints declared in the model.

Parquet enforces no constraints, so they are enforced at load time. Exact duplicates count once. A row
is rejected, with the first reason that applies, if:

* a key column is null (null_key), or different rows share its key (conflicting_key);
* a required column is null (missing_<column>);
* a string exceeds its length limit (too_long_<column>);
* a foreign key is missing from its parent dimension (unknown_<column>).

Nearly all rows are valid, so suspect rows are identified by id alone and only those are compared in
full. The other rows are shuffled once to join with the duplicate keys, or not at all if those can be
broadcast. Foreign keys are checked with a broadcast join or a fixed-size bit filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.model import Table
from storeflow.toolkit.bit_filter import flag_possible_matches
from storeflow.toolkit.distinct import build_duplicate_bitmap, with_duplicate_flag
from storeflow.toolkit.frames import has_null
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch, fits_broadcast


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a delivery.

    `suspects` holds the distinct flagged rows, with their number of `copies` and rejection `reason`, if any.
    `shuffled` indicates whether the accepted rows have lost their input order.
    """

    delivery: DataFrame
    accepted: DataFrame
    suspects: DataFrame
    shuffled: bool

    @property
    def rejected(self) -> DataFrame:
        """The distinct rejected rows, with their reason and the number of copies delivered."""
        return self.suspects.filter(F.col("reason").isNotNull())

    def counts(self) -> dict[str, int]:
        """Return rows_read, including duplicates, and the deduplicated rows_accepted and rows_rejected."""
        extra_copies = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))
        delivered_count = self.delivery.agg(F.count("*")).scalar()
        total, duplicates, rejected = self.suspects.agg(
            delivered_count, extra_copies, F.count("reason")
        ).first()
        return {
            "rows_read": total,
            "rows_accepted": total - duplicates - rejected,
            "rows_rejected": rejected,
        }


def validate_delivery(
    delivery: DataFrame,
    table: Table,
    scratch: Scratch,
    dimensions: Mapping[Table, DataFrame] | None = None,
) -> ValidationResult:
    """Validate a delivery for `table`. `dimensions` holds the tables that its foreign keys reference."""
    key = list(table.key)
    delivery = delivery.select(table.columns)
    fk_checks = [
        _ForeignKeyCheck.of(delivery, field.name, dimensions[field.parent], scratch)
        for field in table.references
    ]
    duplicate_bitmap = build_duplicate_bitmap(delivery, key, scratch)
    shuffled = not fits_broadcast(duplicate_bitmap)
    flagged, deferred_checks = _flag_suspect_rows(
        with_duplicate_flag(delivery, key, duplicate_bitmap), table, fk_checks, scratch
    )
    if shuffled:
        flagged = scratch.keep(flagged)
    suspect_rows = flagged.filter("doubtful").drop("doubtful")
    distinct_suspects = scratch.keep(
        suspect_rows.groupBy(suspect_rows.columns).agg(F.count("*").alias("copies"))
    )

    version_counts = (
        distinct_suspects.filter(~has_null(key))
        .groupBy(key)
        .agg(F.count("*").alias("versions"))
    )
    checked = join_dimension(
        distinct_suspects, version_counts, key, spread_by=table.columns
    )
    if deferred_checks:
        checked = scratch.keep(
            reduce(
                lambda df, fk: fk.check(df, distinct_suspects), deferred_checks, checked
            )
        )
    conflict = F.when(F.col("versions") > 1, "conflicting_key")
    reason = F.coalesce(
        conflict, get_row_error(table), *(fk.reason for fk in fk_checks)
    )
    suspects = checked.select(*table.columns, reason.alias("reason"), "copies")
    # A small anti-join is cheaper than recomputing the flags for the whole delivery.
    use_anti_join = not shuffled and fits_broadcast(version_counts)
    unflagged = (
        delivery.dropna(subset=key).join(version_counts, key, "left_anti")
        if use_anti_join
        else flagged.filter("!doubtful")
    )
    valid_suspects = suspects.filter(F.col("reason").isNull()).select(table.columns)
    return ValidationResult(
        delivery,
        unflagged.select(table.columns).unionByName(valid_suspects),
        suspects,
        shuffled,
    )


def get_row_error(table: Table) -> Column:
    """Return the first row-level constraint violation, or null if there is none."""
    missing = [
        F.when(F.col(f.name).isNull(), f"missing_{f.name}")
        for f in table.required
        if f.name not in table.key
    ]
    too_long = [
        F.when(F.length(f.name) > f.limit, f"too_long_{f.name}") for f in table.limited
    ]
    return F.coalesce(F.when(has_null(table.key), "null_key"), *missing, *too_long)


@dataclass(frozen=True)
class _ForeignKeyCheck:
    """A foreign key check on one column. `ids` holds the valid ids if `known`, otherwise the orphaned ones."""

    column: str
    ids: DataFrame
    known: bool

    @staticmethod
    def of(
        delivery: DataFrame, column: str, parent: DataFrame, scratch: Scratch
    ) -> _ForeignKeyCheck:
        """Build a check from the parent's ids or, if too large to broadcast, from the (usually few) orphaned ids."""
        lookup_columns = [column, F.lit(True).alias("listed")]
        if fits_broadcast(parent.select(lookup_columns)):
            return _ForeignKeyCheck(column, parent.select(lookup_columns), known=True)
        orphaned_ids = (
            delivery.select(column)
            .dropna()
            .distinct()
            .join(parent, column, "left_anti")
        )
        return _ForeignKeyCheck(
            column, scratch.keep(orphaned_ids).select(lookup_columns), known=False
        )

    @property
    def reason(self) -> str:
        return f"unknown_{self.column}"

    def check(self, df: DataFrame, keys_like: DataFrame | None = None) -> DataFrame:
        """Add a column named after `reason`, set to that reason for unknown ids and null otherwise."""
        joined = join_dimension(
            df, self.ids, self.column, keys_like=keys_like, spread_by=df.columns
        )
        is_unknown = (
            F.col("listed").isNull() if self.known else F.col("listed").isNotNull()
        )
        return joined.withColumn(self.reason, F.when(is_unknown, self.reason)).drop(
            "listed"
        )


def _flag_suspect_rows(
    df: DataFrame, table: Table, fk_checks: Sequence[_ForeignKeyCheck], scratch: Scratch
) -> tuple[DataFrame, list[_ForeignKeyCheck]]:
    """Flag possible duplicates and constraint violations as `doubtful`, without a shuffle.

    Also returns the foreign key checks that were too large to broadcast and still need an exact join.
    """
    deferred_checks = []
    flags = ["may_repeat"]
    has_error = get_row_error(table).isNotNull()
    for fk in fk_checks:
        if fits_broadcast(fk.ids):
            df = fk.check(df)
            has_error |= F.col(fk.reason).isNotNull()
        else:
            deferred_checks.append(fk)
            flags.append(f"maybe_{fk.reason}")
            df = flag_possible_matches(df, fk.ids, fk.column, flags[-1], scratch)
    return (
        df.withColumn("doubtful", F.greatest(has_error, *flags)).drop(*flags),
        deferred_checks,
    )
