"""Streaming jobs for sales: cleaning, deduplication and live KPIs."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storeflow.model import SALES
from storeflow.operators import kpis, rfm
from storeflow.operators.cleaning import (
    clean_sales,
    prepare_dated_sales,
    get_price_list,
)
from storeflow.sources.stored_table import StoredTable
from storeflow.streaming.runtime import AppendLog, StreamJob
from storeflow.streaming.sightings import IncrementalAggregate, deduplicate_stream
from storeflow.toolkit import folders
from storeflow.toolkit.frames import read_parquet_or_empty
from storeflow.toolkit.scratch import Scratch, materialize


class PricingJob(StreamJob):
    """Base class for jobs that clean and reprice incoming sales."""

    def clean_arrivals(self, schema: str) -> DataFrame:
        # Snapshot the prices, since nightly loads replace the product table while the stream runs.
        prices_df = materialize(get_price_list(self.dimensions.products))
        return clean_sales(self.arrivals(schema), prices_df)


class CleanSales(PricingJob):
    """Clean and reprice incoming sales, and append them to a table with their arrival IDs."""

    name = "clean_sales"

    def writers(self) -> dict[str, DataStreamWriter]:
        df = self.clean_arrivals(SALES.arrival_schema).select(
            "arrival_id", *SALES.columns, "unit_price", "amount"
        )
        return {
            self.name: df.writeStream.format("parquet").option(
                "path", self.warehouse.path(self.name)
            )
        }

    def result(self) -> DataFrame:
        location = self.warehouse.path(self.name)
        paths = [location] if folders.exists(self.spark, location) else []
        schema = f"arrival_id bigint, {SALES.schema}, unit_price double, amount double"
        return read_parquet_or_empty(self.spark, paths, schema)


class DistinctSales(StreamJob):
    """Deduplicate incoming sales and append each one once, however often or late it is resent."""

    name = "distinct_sales"

    @property
    def log(self) -> AppendLog:
        return AppendLog(self.spark, self.warehouse.path(self.name), SALES.schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        def append_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
            self.log.append(batch_df, batch_id)

        sales_df = self.arrivals(SALES.arrival_schema).select(SALES.columns)
        return {self.name: self.each_batch(deduplicate_stream(sales_df), append_batch)}

    def result(self) -> DataFrame:
        return self.log.read()


class IncrementalAggregationJob(PricingJob):
    """Base class for jobs that maintain an `IncrementalAggregate` of priced sales in a stored table."""

    @property
    @abstractmethod
    def table(self) -> StoredTable:
        """The target table for the aggregates."""

    @abstractmethod
    def tally(self) -> IncrementalAggregate:
        """Return the aggregation definition: grouping key, distinct counts and totals."""

    def as_stored(self, aggregates_df: DataFrame) -> DataFrame:
        """Convert the aggregates to the target table's schema."""
        return aggregates_df

    def writers(self) -> dict[str, DataStreamWriter]:
        aggregate = self.tally()

        def upsert_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
            # Materialize even an already committed batch, since evaluating it advances Spark's state store.
            updates_df = scratch.keep(self.as_stored(batch_df))
            table = self.table
            self.add_once(
                table,
                batch_id,
                lambda **notes: table.patch(updates_df, [aggregate.by], **notes),
            )

        priced_df = prepare_dated_sales(self.clean_arrivals(SALES.schema))
        return {self.name: self.each_batch(aggregate.track(priced_df), upsert_batch)}


class MonthlyKpis(IncrementalAggregationJob):
    """Incrementally maintain monthly KPIs that match a batch run over all sales received so far."""

    name = "live_kpis_monthly"

    @property
    def table(self) -> StoredTable:
        return self.warehouse.derived(self.name, kpis.KPI_SCHEMA)

    def tally(self) -> IncrementalAggregate:
        totals = {name: (F.sum, expr) for name, expr in kpis.summed_terms().items()}
        return IncrementalAggregate("month", kpis.COUNTED_IDS, totals)

    def as_stored(self, aggregates_df: DataFrame) -> DataFrame:
        return kpis.from_sums(aggregates_df)

    def result(self) -> DataFrame:
        return self.table.read().orderBy("month")


class CustomerActivity(IncrementalAggregationJob):
    """Incrementally maintain each customer's last purchase date, frequency and spend.

    Recency changes daily for every customer, so it is computed on read instead of being stored.
    """

    name = "customer_activity"

    @property
    def table(self) -> StoredTable:
        schema = "customer_id bigint, last_date date, frequency bigint, cents bigint"
        return self.warehouse.derived(
            self.name, schema, self.warehouse.by_id("customer_id")
        )

    def tally(self) -> IncrementalAggregate:
        totals = {
            "cents": (F.sum, F.coalesce("cents", F.lit(0))),
            "last_date": (F.max, F.col("transaction_date")),
        }
        return IncrementalAggregate(
            "customer_id", {"frequency": "transaction_id"}, totals
        )

    def result(self) -> DataFrame:
        rfm_df = rfm.with_recency(self.table.read())
        return rfm_df.select(
            "customer_id", "last_date", "recency", "frequency", "monetary"
        )
