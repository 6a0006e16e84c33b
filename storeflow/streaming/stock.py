"""Streaming jobs for stock reports: file ingestion and live low-stock alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storeflow.model import INVENTORY
from storeflow.operators.inventory import LOW_STOCK
from storeflow.sources import csv_files, csv_parsing
from storeflow.sources.stored_table import StoredTable
from storeflow.streaming.runtime import AppendLog, StreamJob
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch, materialize


class StockFileIngest(StreamJob):
    """Ingest each new stock CSV file once, parsing columns by position and quarantining malformed lines.

    Files must appear atomically: write to another directory or to a dot-prefixed name, then rename.
    """

    name = "stock_files"

    @property
    def loaded(self) -> AppendLog:
        schema = f"file_name string, line_no int, {INVENTORY.schema}"
        return AppendLog(self.spark, self.warehouse.path(self.name), schema)

    @property
    def refused(self) -> AppendLog:
        schema = "file_name string, line_no int, reason string, column_name string, line string"
        return AppendLog(
            self.spark, self.warehouse.path(f"quarantine/{self.name}"), schema
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        def ingest_batch(df: DataFrame, batch_id: int, scratch: Scratch) -> None:
            parsed_df = scratch.keep(
                csv_parsing.parse_by_position(
                    csv_files.with_line_numbers(df, scratch), INVENTORY
                )
            )
            self.refused.append(csv_parsing.rejected(parsed_df), batch_id)
            self.loaded.append(csv_parsing.accepted(parsed_df, INVENTORY), batch_id)

        lines_df = csv_files.scan_lines(
            self.spark, self.reader(), self.feed.landing_dir, self.feed.landing_dir
        )
        return {self.name: self.each_batch(lines_df, ingest_batch)}

    def result(self) -> DataFrame:
        return self.loaded.read()


class StockoutAlerts(StreamJob):
    """Maintain a table of known products whose latest closing stock is below ten units.

    If several reports share the latest date, the lowest closing stock is used. A later valid report
    at or above the threshold clears the alert.
    """

    name = "stockout_alerts"

    @property
    def table(self) -> StoredTable:
        schema = "product_id bigint, product_name string, date date, closing_stock int"
        return self.warehouse.derived(
            self.name, schema, self.warehouse.by_id("product_id")
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        # Snapshot the product names, since nightly loads replace the product table while the stream runs.
        products_df = materialize(
            self.dimensions.products.select("product_id", "product_name")
        )
        reports_df = self.arrivals(INVENTORY.schema).dropna(
            subset=["product_id", "date", "closing_stock"]
        )
        # Pack the ordering into one bigint: date ascending, then closing stock descending.
        sort_key = F.unix_date("date").cast("bigint") * (1 << 32) - F.col(
            "closing_stock"
        )
        latest_df = reports_df.groupBy("product_id").agg(
            F.max("date").alias("date"),
            F.max_by("closing_stock", sort_key).alias("closing_stock"),
        )

        def merge_alerts(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
            matched_df = join_dimension(
                scratch.keep(batch_df), products_df, "product_id", "inner"
            )
            self.table.patch(
                matched_df, ["product_id"], delete=F.col("closing_stock") >= LOW_STOCK
            )

        return {self.name: self.each_batch(latest_df, merge_alerts)}

    def result(self) -> DataFrame:
        return self.table.read()
