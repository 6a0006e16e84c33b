"""Exact streaming deduplication and distinct counts, backed by Spark's state store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` alone would shuffle every copy of a heavily resent sale to one task, so each
    Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates()


@dataclass(frozen=True)
class IncrementalAggregate:
    """Streaming aggregation grouped on the `by` column.

    `distinct` maps output names to the ID columns to count, and `totals` maps output names to
    (aggregate function, expression) pairs. Spark has no exact distinct count for streams, so the
    first occurrence of each ID is counted instead.
    """

    by: str
    distinct: Mapping[str, str]
    totals: Mapping[str, tuple[Callable[[str], Column], Column]]

    def track(self, stream_df: DataFrame) -> DataFrame:
        """Return the running aggregates. In update mode, each micro-batch emits only the groups it has rows for."""
        ids_df = stream_df.select(
            self.by, F.posexplode(F.array(*self.distinct.values())).alias("kind", "id")
        )
        values_df = stream_df.select(
            self.by, *(expr.alias(name) for name, (_, expr) in self.totals.items())
        )
        combined_df = deduplicate_stream(ids_df.dropna(subset=["id"])).unionByName(
            values_df, allowMissingColumns=True
        )
        return combined_df.groupBy(self.by).agg(
            *(
                F.count_if(F.col("kind") == index).alias(name)
                for index, name in enumerate(self.distinct)
            ),
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in self.totals.items()
            ),
        )
