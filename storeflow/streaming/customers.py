"""Stream changes into the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storeflow.model import CUSTOMERS
from storeflow.operators.admission import get_row_error
from storeflow.operators.changes import get_latest_versions
from storeflow.streaming.runtime import StreamJob
from storeflow.toolkit.scratch import Scratch


class CustomerUpdates(StreamJob):
    """Upsert each customer's latest record, by arrival timestamp, into the warehouse's customer dimension.

    Streaming state tracks each customer's latest version, so older rows read out of order are ignored.
    Rows with a null id or over-length strings go to quarantine/customer_feed before deduplication.
    """

    name = "customer_updates"

    def writers(self) -> dict[str, DataStreamWriter]:
        arrivals = self.arrivals(CUSTOMERS.arrival_schema).withColumn(
            "reason", get_row_error(CUSTOMERS)
        )
        latest_df = get_latest_versions(
            arrivals.filter(F.col("reason").isNull()).drop("reason"), CUSTOMERS.key
        )
        quarantine_writer = arrivals.filter(
            F.col("reason").isNotNull()
        ).writeStream.format("parquet")

        def upsert_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
            self.warehouse.table(CUSTOMERS).patch(
                scratch.keep(batch_df.select(CUSTOMERS.columns)), CUSTOMERS.key
            )

        return {
            self.name: self.each_batch(latest_df, upsert_batch),
            f"{self.name}_refused": quarantine_writer.option(
                "path", self.warehouse.path("quarantine/customer_feed")
            ),
        }

    def result(self) -> DataFrame:
        return self.warehouse.read(CUSTOMERS)
