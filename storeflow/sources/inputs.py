"""Locate and read a job's input tables in a folder. Schemas are always declared, never inferred."""

from __future__ import annotations

from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.errors import InvalidInputError
from storeflow.model import CUSTOMERS, INVENTORY, PRODUCTS, SALES, STORES, Table
from storeflow.sources import csv_files, csv_parsing
from storeflow.sources.outputs import Outputs
from storeflow.sources.stored_table import StoredTable
from storeflow.sources.warehouse import Warehouse
from storeflow.toolkit import folders
from storeflow.toolkit.scratch import Scratch

# Cells are matched to columns by position or by header name. "export" also matches by name, but uses
# tolerant parsing, and its line_no counts records, which may span multiple lines.
ColumnMatchMode = Literal["position", "name", "export"]


class Inputs:
    """Reads the tables in a folder, each from the first of these sources that exists:

    * `<name>.parquet`, a Parquet file or folder;
    * `<name>/`, a table in a loaded warehouse;
    * `<feed>.csv` or `<feed>/`, CSV files with headers, read by column name. Unparseable lines are
      quarantined in `outputs`; without `outputs` they raise `InvalidInputError`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, outputs: Outputs | None = None
    ):
        self.spark = spark
        self.folder = str(folder)
        self._outputs = outputs
        self.quarantined: list[DataFrame] = []

    @cached_property
    def sales(self) -> DataFrame:
        return self.table(SALES)

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table(INVENTORY)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @cached_property
    def stores(self) -> DataFrame:
        return self.table(STORES)

    @property
    def transaction_feed(self) -> DataFrame:
        """New, late and corrected sales, with arrival timestamps."""
        return self._parquet("transaction_feed", SALES.arrival_schema)

    @property
    def customer_feed(self) -> DataFrame:
        """New and updated customers, with arrival timestamps."""
        return self._parquet("customer_feed", CUSTOMERS.arrival_schema)

    @property
    def holidays(self) -> DataFrame | None:
        """The holiday calendar, if the folder has one. A holiday with a null region applies to all regions."""
        schema = "date date, name string, region string"
        return (
            self._parquet("holidays", schema)
            if self._holds("holidays.parquet")
            else None
        )

    def table(self, table: Table) -> DataFrame:
        if self._holds(f"{table.name}.parquet"):
            return self._parquet(table.name, table.schema)
        stored_table = self._stored(table)
        return (
            stored_table.read()
            if stored_table.exists()
            else self.csv(table, "name").select(table.columns)
        )

    def delivery(self, table: Table) -> DataFrame:
        """Read the typed but unvalidated rows delivered for a table."""
        return self._parquet(table.delivery, table.schema)

    def has_stored(self, table: Table) -> bool:
        """Return whether the folder contains a typed copy of the table, rather than only raw files."""
        return self._holds(f"{table.name}.parquet") or self._stored(table).exists()

    def lines(self, table: Table, scratch: Scratch) -> DataFrame:
        """Read the raw lines of a table's CSV feed as file_name, line_no and line.

        Reads `<feed>.csv` or `<feed>/`, falling back to `csv_lines.parquet`, an archive of all
        feeds' files with one row per line.
        """
        if location := self._feed_files(table):
            return csv_files.read_lines(self.spark, location, self.folder, scratch)
        if not self._holds("csv_lines.parquet"):
            raise InvalidInputError(f"{self.folder} has no {table.feed} to read")
        archive_df = self._parquet("csv_lines", csv_files.ARCHIVE_SCHEMA)
        return archive_df.filter(F.col("feed") == table.feed).drop("feed")

    def parsed(
        self, table: Table, match_mode: ColumnMatchMode, scratch: Scratch
    ) -> DataFrame:
        """Parse a table's `lines` once with `csv_parsing` and materialize the result in `scratch`."""

        def parse(lines: DataFrame) -> DataFrame:
            if match_mode == "position":
                return csv_parsing.parse_by_position(lines, table)
            return csv_parsing.parse_by_header(
                lines, table, scratch, tolerant=match_mode == "export"
            )

        if not (location := self._feed_files(table)):
            return scratch.keep(parse(self.lines(table, scratch)))
        with Scratch(self.spark) as raw_scratch:
            if match_mode == "export":
                # Scanning records is limited to one task per file. Materialize them so any number of tasks can parse.
                raw_df = raw_scratch.keep(
                    csv_files.with_sequence_numbers(
                        csv_files.scan_records(self.spark, location, self.folder)
                    )
                )
            else:
                raw_df = csv_files.scan_lines(
                    self.spark, self.spark.read, location, self.folder
                )
            return csv_files.with_line_numbers(parse(raw_df), scratch).filter(
                F.col("line_no") != 1
            )

    def csv(
        self, table: Table, match_mode: ColumnMatchMode, scratch: Scratch | None = None
    ) -> DataFrame:
        """Read a table's CSV feed as typed rows, each with its file_name and line_no.

        The result stays readable for the lifetime of `scratch`, which defaults to a new `Scratch`.
        """
        parsed_df = self.parsed(table, match_mode, scratch or Scratch(self.spark))
        rejected_df = csv_parsing.rejected(parsed_df)
        if self._outputs is not None:
            self.quarantined.append(
                self._outputs.quarantine(f"{table.feed}_lines", rejected_df)
            )
        elif bad_row := rejected_df.head():
            raise InvalidInputError(
                f"Can't read line {bad_row.line_no} of {bad_row.file_name}: {bad_row.reason}"
            )
        return csv_parsing.accepted(parsed_df, table)

    def _feed_files(self, table: Table) -> str | None:
        for name in (f"{table.feed}.csv", table.feed):
            # Skip a warehouse table folder with the same name, since it contains Parquet rather than CSV.
            if self._holds(name) and not (
                name == table.name and self._stored(table).exists()
            ):
                return folders.join(self.folder, name)
        return None

    def _stored(self, table: Table) -> StoredTable:
        return Warehouse(self.spark, self.folder).table(table)

    def _holds(self, name: str) -> bool:
        return folders.exists(self.spark, folders.join(self.folder, name))

    def _parquet(self, name: str, schema: str) -> DataFrame:
        if not self._holds(f"{name}.parquet"):
            raise InvalidInputError(f"{self.folder} has no {name}.parquet to read")
        return self.spark.read.schema(schema).parquet(
            folders.join(self.folder, f"{name}.parquet")
        )


class CatalogInputs(Inputs):
    """Reads the five tables from the session's current database by their unqualified names."""

    def table(self, table: Table) -> DataFrame:
        return self.spark.table(table.name)
