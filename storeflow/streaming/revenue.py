"""Streaming jobs for charged revenue: late-arrival metrics and daily totals that reflect corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storeflow.functions.dates import month_start
from storeflow.functions.money import (
    charged_cents,
    coalesce_to_zero,
    sum_money,
    sum_cents_as_money,
)
from storeflow.model import SALES
from storeflow.sources.stored_table import PartitionSpec, StoredTable
from storeflow.streaming.corrections import compute_sale_deltas
from storeflow.streaming.runtime import StreamJob
from storeflow.toolkit.scratch import Scratch


class LateArrivals(StreamJob):
    """Count, per received date, the sales that arrive after their transaction month has ended."""

    name = "late_arrivals"

    @property
    def table(self) -> StoredTable:
        return self.warehouse.derived(
            self.name,
            "received_date date, arrivals bigint, undated bigint, late_rows bigint, late_revenue decimal(38,2), "
            "max_delay_days int",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        received_date = F.to_date("received_at")
        transaction_date = F.col("transaction_date")
        is_late = transaction_date < month_start(received_date)
        daily_stats = (
            self.arrivals(SALES.arrival_schema)
            .groupBy(received_date.alias("received_date"))
            .agg(
                F.count("*").alias("arrivals"),
                F.count_if(transaction_date.isNull()).alias("undated"),
                F.count_if(is_late).alias("late_rows"),
                sum_cents_as_money(F.when(is_late, charged_cents())).alias(
                    "late_revenue"
                ),
                F.max(F.datediff(received_date, transaction_date)).alias(
                    "max_delay_days"
                ),
            )
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
            self.table.merge(scratch.keep(batch_df), ["received_date"])

        return {self.name: self.each_batch(daily_stats, upsert_batch)}

    def result(self) -> DataFrame:
        return self.table.read()


class StoreDailyRevenue(StreamJob):
    """Maintain each store's daily order count and charged revenue as sales and corrections arrive.

    A correction must retract the previous version, which may belong to a different store or day.
    Streaming state holds each sale's current version, so a micro-batch processes only its own sales
    and applies the resulting deltas to the table.
    """

    name = "store_daily_revenue"
    _KEY = ["store_id", "transaction_date"]
    _VERSIONS = (
        "arrival_id bigint, received_at timestamp_ntz, transaction_id bigint, store_id bigint, "
        "transaction_date date, gross_amount decimal(12,2)"
    )

    @property
    def table(self) -> StoredTable:
        schema = "store_id bigint, transaction_date date, orders bigint, revenue decimal(38,2)"
        return self.warehouse.derived(
            self.name, schema, PartitionSpec.by_month("transaction_date")
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        def apply_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
            aggregates = F.sum("orders").alias("orders"), sum_cents_as_money(
                "cents"
            ).alias("revenue")
            # Materialize even an already committed batch, since Spark only updates its state when the batch is evaluated.
            deltas = scratch.keep(batch_df.groupBy(self._KEY).agg(*aggregates))
            table = self.table
            self.add_once(
                table,
                batch_id,
                lambda **notes: table.update(deltas, self._applied, **notes),
            )

        return {
            self.name: self.each_batch(
                compute_sale_deltas(self.arrivals(self._VERSIONS)), apply_batch
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def _applied(self, deltas: DataFrame, existing_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(deltas).groupBy(self._KEY)
        return grouped.agg(
            F.sum("orders").alias("orders"),
            coalesce_to_zero(sum_money("revenue")).alias("revenue"),
        ).filter("orders > 0")
