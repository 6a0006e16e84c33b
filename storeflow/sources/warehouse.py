"""The warehouse: a folder containing the five typed tables and the rows rejected by each load."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.errors import InvalidInputError
from storeflow.model import TABLES, Table
from storeflow.session import map_concurrently
from storeflow.sources.outputs import Outputs
from storeflow.sources.stored_table import PartitionSpec, StoredTable
from storeflow.toolkit import folders
from storeflow.toolkit.scratch import new_folder


class Warehouse:
    """The warehouse at `location`. Defaults to a new warehouse under the shared folder.

    Fact tables are partitioned by month, so corrections rewrite only the affected months.
    Tables keyed by an id can be hash-partitioned into `buckets` for the same reason. If `buckets` is
    omitted, existing tables keep their bucket count and new tables get a single bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.location = str(location) if location else new_folder(spark, "warehouse")
        self.buckets = buckets

    def table(self, table: Table) -> StoredTable:
        layout = (
            PartitionSpec.by_month(table.date)
            if table.date
            else self.by_id(table.key[0])
        )
        return StoredTable(
            self.spark,
            self.path(table.name),
            table.schema,
            layout,
            partial(self._point_views, table),
        )

    def derived(
        self, name: str, schema: str, layout: PartitionSpec | None = None
    ) -> StoredTable:
        """Return a derived table that a job maintains alongside the five core tables."""
        return StoredTable(self.spark, self.path(name), schema, layout)

    def by_id(self, column: str) -> PartitionSpec | None:
        return PartitionSpec.by_hash(column, self.buckets) if self.buckets else None

    def path(self, name: str) -> str:
        return folders.join(self.location, name)

    def read(self, table: Table) -> DataFrame:
        return self.table(table).read()

    def quarantine(
        self, name: str, rejected_df: DataFrame, load_id: str | None = None
    ) -> str:
        """Write a load's rejected rows to its own quarantine partition and return the load id.

        Rerunning the load overwrites that partition, so the write is idempotent. If `load_id` is
        omitted, it is derived from a hash of the rejected rows.
        """
        if load_id is None:
            digest = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
            load_id = f"unnamed-{int(rejected_df.agg(digest).first()[0] or 0) % (1 << 64):016x}"
        Outputs(self.spark, self.location).quarantine(
            _load_partition_path(name, load_id), rejected_df
        )
        return load_id

    def quarantined(self, table: Table, load_id: str) -> DataFrame:
        """Read a load's rejected rows for a table, each with its `reason` and the number of `copies` delivered."""
        reader = self.spark.read.schema(f"{table.schema}, reason string, copies bigint")
        return reader.parquet(
            self.path(f"quarantine/{_load_partition_path(table.name, load_id)}")
        )

    def create_missing(
        self,
        initial_data: Mapping[Table, DataFrame] | None = None,
        tables: Iterable[Table] = TABLES,
    ) -> None:
        """Create any missing `tables`, either from `initial_data` or empty. Existing tables are left unchanged."""
        initial_data = initial_data or {}

        def create_table(table: Table) -> None:
            target = self.table(table)
            if table in initial_data and not target.exists():
                # Only bucketed tables need a shuffle, since fact rows arrive roughly in date order.
                target.commit(
                    target.stage(
                        initial_data[table],
                        regroup=target.layout.column == table.key[0],
                    )
                )
            else:
                target.create()

        map_concurrently(self.spark, create_table, tables)

    def register(self, database: str, make_current: bool = False) -> None:
        """Register the five tables in a catalog database for SQL access, creating the database if needed.

        Each table is exposed as a view of its committed version, refreshed on later commits. With
        `make_current`, the session's queries can use unqualified table names.
        """
        if not re.fullmatch(r"\w+", database):
            raise InvalidInputError(
                f"A database's name has only letters, digits and underscores, unlike {database!r}"
            )
        database_path = folders.qualify_path(
            self.spark, self.path(f"catalog/{database}")
        )
        folders.make_folder(self.spark, database_path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :home",
            args={"home": database_path},
        )
        map_concurrently(
            self.spark,
            lambda table: self._point_views(table, self.table(table)),
            TABLES,
        )
        if make_current:
            self.spark.catalog.setCurrentDatabase(database)

    def _point_views(self, table: Table, stored_table: StoredTable) -> None:
        """Refresh the table's view in each registered database that exists in this session's catalog."""
        for database in folders.list_child_names(self.spark, self.path("catalog")):
            if self.spark.catalog.databaseExists(database):
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW `{database}`.{table.name} AS {stored_table.as_sql()}"
                )


def _load_partition_path(name: str, load_id: str) -> str:
    return f"{name}/load={quote(load_id, safe='')}"
