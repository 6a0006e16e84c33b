"""Shared streaming job infrastructure: file source, query lifecycle, and idempotent sinks."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from storeflow.session import temporary_settings
from storeflow.sources.inputs import Inputs
from storeflow.sources.stored_table import StoredTable
from storeflow.sources.warehouse import Warehouse
from storeflow.toolkit import folders
from storeflow.toolkit.frames import read_parquet_or_empty
from storeflow.toolkit.scratch import Scratch

# Use RocksDB because state that is never evicted by a watermark would outgrow the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """File source configuration: landing directory, micro-batch size, and trigger interval.

    If `every` is set (e.g. "1 minute"), the job runs until stopped; otherwise it processes the available
    files and exits. The state partition count is fixed by spark.sql.shuffle.partitions on the first run.
    """

    landing_dir: str
    files_per_batch: int = 1000
    every: str | None = None


class StreamJob(ABC):
    """Base class for streaming jobs that read `feed` and store tables and checkpoints in `warehouse`.

    Dimension tables are read as of job start from `dimensions`, which defaults to the warehouse.
    """

    name: str

    def __init__(
        self, feed: Feed, warehouse: Warehouse, dimensions: Inputs | None = None
    ):
        self.spark = warehouse.spark
        self.feed = feed
        self.warehouse = warehouse
        self.dimensions = dimensions or Inputs(self.spark, warehouse.location)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self) -> list[StreamingQuery]:
        trigger = (
            {"processingTime": self.feed.every}
            if self.feed.every
            else {"availableNow": True}
        )
        folders.make_folder(self.spark, self.feed.landing_dir)
        with temporary_settings(self.spark, STATE_STORE_SETTINGS):
            return [
                writer.option("checkpointLocation", self._checkpoint(name))
                .trigger(**trigger)
                .start()
                for name, writer in self.writers().items()
            ]

    def run(self) -> None:
        """Start all queries and await termination. If one query fails, the others are stopped."""
        queries = self.start()
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def reader(self) -> DataStreamReader:
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.feed.files_per_batch, recursiveFileLookup=True
        )

    def arrivals(self, schema: str) -> DataFrame:
        """Read the Parquet files in the landing directory as a streaming DataFrame."""
        return self.reader().schema(schema).parquet(self.feed.landing_dir)

    def each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int, Scratch], None]
    ) -> DataStreamWriter:
        """Return an update-mode writer that calls `handler` with each micro-batch, its ID, and its scratch directory."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.spark) as scratch:
                handler(batch_df, batch_id, scratch)

        return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)

    def add_once(
        self, table: StoredTable, batch_id: int, write_fn: Callable[..., object]
    ) -> None:
        """Write a batch idempotently, calling `write_fn` only if `table` has not already committed it.

        `write_fn` receives `stream_id` and `batch_id` and must commit them as metadata (`notes`) with its rows.
        Spark replays the last batch after a restart, which would otherwise double-count running totals.
        """
        checkpoint_metadata = folders.read_text(
            self.spark, folders.join(self._checkpoint(self.name), "metadata")
        )
        stream_id = json.loads(checkpoint_metadata)["id"]
        commit_metadata = table.latest().notes
        if commit_metadata.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{table.location} was built from another checkpoint; start both afresh or neither"
            )
        if commit_metadata.get("batch_id", -1) < batch_id:
            write_fn(stream_id=stream_id, batch_id=batch_id)

    def _checkpoint(self, name: str) -> str:
        return self.warehouse.path(f"checkpoints/{name}")


class AppendLog:
    """Append-only table partitioned by batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.location = location
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the rows read back from storage."""
        partition_path = folders.join(self.location, f"batch_id={batch_id}")
        df.write.mode("overwrite").parquet(partition_path)
        return self.spark.read.schema(self.schema).parquet(partition_path)

    def with_batch_ids(self) -> DataFrame:
        paths = [self.location] if folders.exists(self.spark, self.location) else []
        return read_parquet_or_empty(
            self.spark, paths, f"{self.schema}, batch_id bigint"
        )

    def read(self) -> DataFrame:
        return self.with_batch_ids().drop(F.col("batch_id"))
