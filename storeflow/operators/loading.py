"""Load deliveries into the warehouse: upsert dimensions, overwrite facts and quarantine rejected rows.

Each table is committed atomically, so an interrupted load loses no data and can be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.errors import InvalidInputError
from storeflow.model import DIMENSIONS, FACTS, Table
from storeflow.operators.admission import validate_delivery
from storeflow.session import map_concurrently, run_concurrently
from storeflow.sources import csv_parsing
from storeflow.sources.inputs import Inputs
from storeflow.sources.warehouse import Warehouse
from storeflow.toolkit.frames import has_null, union_by_name
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch, materialize

log = logging.getLogger(__name__)

Counts = dict[str, int]


@dataclass(frozen=True)
class Load:
    """A single load of the typed deliveries in `data`.

    The `id` and counts are committed with each table's rows, so a restart can skip completed tables.
    If a delivery's rejection rate exceeds `max_refused_share`, its table is left unchanged, so that
    one corrupt file can't overwrite the facts. When that limit is below 1, an empty delivery for a
    non-empty fact table also leaves the table unchanged.
    """

    data: Inputs
    warehouse: Warehouse
    id: str | None = None
    max_refused_share: float = 1.0

    def all_tables(self) -> dict[Table, Counts]:
        """Load the dimensions concurrently, then the facts, validating foreign keys against the merged dimensions."""
        counts = {}
        for tables in (DIMENSIONS, FACTS):
            counts |= dict(
                zip(tables, map_concurrently(self.warehouse.spark, self.table, tables))
            )
        return counts

    def table(
        self, table: Table, parents: Mapping[Table, DataFrame] | None = None
    ) -> Counts:
        """Validate one delivery, quarantine the rejected rows and write the accepted rows.

        Foreign keys are checked against `parents`, which defaults to the warehouse's dimensions.
        """
        target = self.warehouse.table(table)
        metadata = target.latest().notes
        if self.id is not None and metadata.get("load_id") == self.id:
            log.info("%s already holds load %s", table.name, self.id)
            return metadata["counts"]
        parents = parents or {
            field.parent: self.warehouse.read(field.parent)
            for field in table.references
        }
        with Scratch(self.warehouse.spark) as scratch:
            delivery, counts = self.receive(table, scratch)
            validation = validate_delivery(delivery, table, scratch, parents)
            if table in FACTS:
                stage = partial(
                    target.stage,
                    validation.accepted,
                    regroup=validation.shuffled,
                    owner=self.id,
                )
            else:
                stage = partial(
                    target.stage_merge, validation.accepted, table.key, owner=self.id
                )
            quarantine = partial(
                self.warehouse.quarantine, table.name, validation.rejected, self.id
            )
            staged, validation_counts, quarantine_id = run_concurrently(
                self.warehouse.spark, stage, validation.counts, quarantine
            )
        counts |= validation_counts
        self._check_refusals(table, counts)
        target.commit(
            staged, load_id=self.id, counts=counts, quarantine_id=quarantine_id
        )
        log.info("Loaded %s: %s", table.name, counts)
        return counts

    def receive(self, table: Table, scratch: Scratch) -> tuple[DataFrame, Counts]:
        """Return the table's delivered rows and any additional counts to record with the load."""
        return self.data.delivery(table), {}

    def _check_refusals(self, table: Table, counts: Counts) -> None:
        rejected_count = counts["rows_rejected"] + counts.get("lines_unparsed", 0)
        total_count = rejected_count + counts["rows_accepted"]
        if rejected_count > self.max_refused_share * total_count:
            raise InvalidInputError(
                f"{rejected_count} of {total_count} rows for {table.name} were refused; the table is unchanged"
            )
        reject_empty = self.max_refused_share < 1 and table in FACTS
        if (
            reject_empty
            and not total_count
            and self.warehouse.table(table).latest().used_slots
        ):
            raise InvalidInputError(
                f"The delivery for {table.name} is empty; the table is unchanged"
            )


class CsvLoad(Load):
    """A load of the raw CSV feeds, parsed by column position. Malformed lines are also quarantined."""

    def receive(self, table: Table, scratch: Scratch) -> tuple[DataFrame, Counts]:
        parsed = self.data.parsed(table, "position", scratch)
        parse_stats = parsed.agg(
            F.count("*").alias("lines_read"), F.count("reason").alias("lines_unparsed")
        )
        quarantine = partial(
            self.warehouse.quarantine,
            f"{table.feed}_lines",
            csv_parsing.rejected(parsed),
            self.id,
        )
        line_counts, _ = run_concurrently(
            self.warehouse.spark, parse_stats.first, quarantine
        )
        return csv_parsing.accepted(parsed, table), line_counts.asDict()


def replay_rejected_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Revalidate the rows rejected by a fact table's last load and insert those whose foreign keys now resolve.

    Returns each rejected row with its `outcome`. Rows already in the table are never overwritten,
    since they may be later corrections.
    """
    target = warehouse.table(table)
    key = list(table.key)
    if (load_id := target.latest().notes.get("quarantine_id")) is None:
        raise InvalidInputError(
            f"{warehouse.location} holds no load of {table.name} to replay"
        )
    rejected = checked = warehouse.quarantined(table, load_id)
    for field in table.references:
        parent_keys = warehouse.read(field.parent).select(
            field.name, F.lit(True).alias(f"known_{field.name}")
        )
        checked = join_dimension(
            checked,
            parent_keys,
            field.name,
            keys_like=rejected,
            spread_by=table.columns,
        )
    reason = F.col("reason")
    outcome = (
        F.when(reason.startswith("missing_"), "missing_value")
        .when(reason.startswith("too_long_"), "too_long")
        .when(~reason.startswith("unknown_"), reason)
        .when(
            has_null([f"known_{field.name}" for field in table.references]),
            "still_orphan",
        )
        .otherwise("admitted")
    )
    outcomes = materialize(checked.select(*table.columns, outcome.alias("outcome")))
    with Scratch(warehouse.spark) as scratch:
        accepted = scratch.keep(outcomes.filter("outcome = 'admitted'").drop("outcome"))
        existing_keys = join_dimension(
            target.read().select(key), accepted.select(key), key, "left_semi"
        ).distinct()
        if not (
            new_rows := scratch.keep(accepted.join(existing_keys, key, "left_anti"))
        ).isEmpty():
            target.update(
                new_rows, lambda incoming, existing: existing.unionByName(incoming)
            )
    return outcomes


def preview_rejections(data: Inputs) -> DataFrame:
    """Dry-run a load of the typed deliveries against the input folder's dimensions, counting rejections by table and reason."""
    scratch = Scratch(data.spark)
    merged_keys = {}
    rejections = []

    def count_rejections(table: Table) -> DataFrame:
        validation = validate_delivery(
            data.delivery(table), table, scratch, merged_keys
        )
        if table in DIMENSIONS:
            merged_keys[table] = (
                data.table(table)
                .unionByName(validation.accepted)
                .select(*table.key)
                .distinct()
            )
        by_reason = validation.rejected.groupBy(
            F.lit(table.name).alias("table_name"), "reason"
        )
        return by_reason.agg(
            F.count("*").alias("distinct_rows"), F.sum("copies").alias("row_count")
        )

    for tables in (DIMENSIONS, FACTS):
        rejections += map_concurrently(data.spark, count_rejections, tables)
    return union_by_name(rejections)
