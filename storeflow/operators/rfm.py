"""Score customers from 1 to 5 on recency, frequency and monetary value (RFM) using exact quintiles.

Quintiles are right-closed bins between linearly interpolated edges. No value lies between two
adjacent sorted values, so the lower neighbour of each edge (its cut point) gives the same bins as
the edge itself. Tied recency and monetary values share a bin. Frequency has so many ties that it is
binned by rank instead, with customer_id as the tie-breaker. `ntile` would produce different bins.
"""

from __future__ import annotations

import math
import warnings
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.errors import RepeatedEdgesWarning
from storeflow.functions.dates import date_from_epoch_days, quarter_end
from storeflow.functions.money import from_cents, sum_cents_as_money
from storeflow.session import run_concurrently
from storeflow.toolkit.frames import create_literal_df
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.ranking import (
    ceil_position,
    floor_position,
    select_rows_at_positions,
)
from storeflow.toolkit.scratch import materialize

BINS = 5
# Spend per unit of marker size in the scatter plot.
SPEND_PER_POINT = 50
# Maps each measure to the integer column that stores it.
MEASURES = {"recency": "recency", "frequency": "frequency", "monetary": "cents"}
SCORE_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r",
    "f",
    "m",
    "rfm_score",
]

# A cut point as (measure value, customer_id).
Cut = tuple[Column, Column]
# The same pair as Python values. Recency ties share a bin, so they need no customer_id.
Neighbour = tuple[int, int | None]


def compute_customer_measures(priced_sales: DataFrame) -> DataFrame:
    """Compute each customer's recency (days before the latest sale overall), distinct order count and spend."""
    return with_recency(
        materialize(
            priced_sales.groupBy("customer_id").agg(
                F.max("transaction_date").alias("last_date"),
                F.count_distinct("transaction_id").alias("frequency"),
                F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"),
            )
        )
    )


def with_recency(activity: DataFrame) -> DataFrame:
    """Add recency and monetary. Rows with a null customer_id count towards the latest date, then are dropped."""
    latest_day = activity.agg(F.unix_date(F.max("last_date"))).first()[0]
    return activity.filter(F.col("customer_id").isNotNull()).withColumns(
        {
            "recency": F.datediff(date_from_epoch_days(latest_day), "last_date"),
            "monetary": from_cents(F.col("cents")),
        }
    )


@dataclass(frozen=True)
class Quintiles:
    """The lower and upper (value, customer_id) neighbours of each measure's six quintile edges."""

    customers: int
    below: dict[str, list[Neighbour]]
    above: dict[str, list[Neighbour]]

    @staticmethod
    def of(measures: DataFrame) -> Quintiles:
        """Compute the quintiles. The date range bounds recency's cardinality, so it uses a histogram instead of a sort."""
        recency_counts = measures.groupBy("recency").count()
        histogram, ranked = run_concurrently(
            measures.sparkSession,
            recency_counts.collect,
            partial(_edge_neighbours_from_sort, measures),
        )
        neighbours_by_measure = (
            {"recency": _edge_neighbours_from_histogram(dict(histogram)), **ranked}
            if histogram
            else {}
        )
        return Quintiles(
            sum(count for _, count in histogram),
            {
                name: neighbours[: BINS + 1]
                for name, neighbours in neighbours_by_measure.items()
            },
            {
                name: neighbours[BINS + 1 :]
                for name, neighbours in neighbours_by_measure.items()
            },
        )

    def edges(self) -> dict[str, list[Fraction]]:
        """Return the interpolated edges, from minimum to maximum, as exact fractions."""
        edges = {}
        for name, lower in self.below.items():
            unit = Fraction(1, 100) if name == "monetary" else 1
            weights = [
                Fraction((self.customers - 1) * edge % BINS, BINS)
                for edge in range(BINS + 1)
            ]
            neighbours = zip(lower, self.above[name], weights)
            edges[name] = [
                (low + (high - low) * weight) * unit
                for (low, _), (high, _), weight in neighbours
            ]
        return edges

    def cuts(self) -> dict[str, list[Cut]]:
        return {
            name: [(F.lit(v), F.lit(c)) for v, c in self.below.get(name, [])[1:-1]]
            for name in MEASURES
        }

    def warn_of_repeats(self) -> None:
        """To refuse such data instead, turn `RepeatedEdgesWarning` into an error with `warnings`."""
        tied_measures = [
            name for name, edges in self.edges().items() if len(set(edges)) < len(edges)
        ]
        if tied_measures:
            warnings.warn(
                f"Quintile edges coincide for {', '.join(tied_measures)}",
                RepeatedEdgesWarning,
                stacklevel=3,
            )


def score(measures: DataFrame) -> DataFrame:
    """Add r, f, m and rfm_score using quintiles computed over all customers."""
    quintiles = Quintiles.of(measures)
    quintiles.warn_of_repeats()
    return with_rfm_scores(measures, quintiles.cuts())


def score_by_group(measures: DataFrame, group_col: str) -> DataFrame:
    """Add RFM scores using per-group quintiles. Null is treated as its own group."""
    cut_rows = select_rows_at_positions(
        _unpivot_measures(measures, list(MEASURES), group_col),
        ["value", "customer_id"],
        lambda size: [floor_position(size, cut, BINS) for cut in range(1, BINS)],
        by=[group_col, "measure"],
    )
    # Wrap the join key in an array to make the join null-safe.
    group_key = F.array(group_col).alias("group_key")
    cut_struct = F.struct("pick", "value", "customer_id")
    cut_aggs = [
        F.sort_array(
            F.collect_list(F.when(F.col("measure") == index, cut_struct))
        ).alias(f"{name}_cuts")
        for index, name in enumerate(MEASURES)
    ]
    group_cuts = materialize(cut_rows.groupBy(group_key).agg(*cut_aggs))
    joined = join_dimension(
        measures.select("*", group_key),
        group_cuts,
        "group_key",
        spread_by=["customer_id"],
    )
    cut_cols = {
        name: [F.col(f"{name}_cuts")[index] for index in range(BINS - 1)]
        for name in MEASURES
    }
    cuts = {
        name: [(cut["value"], cut["customer_id"]) for cut in cut_cols[name]]
        for name in MEASURES
    }
    return with_rfm_scores(joined, cuts).select(
        *measures.columns, "r", "f", "m", "rfm_score"
    )


def with_rfm_scores(
    measures: DataFrame, cuts: Mapping[str, Sequence[Cut]]
) -> DataFrame:
    """Add RFM scores. A value's bin is 1 plus the number of cuts strictly below it; the most recent customers get r = 5."""

    def assign_bin(name: str) -> Column:
        value = F.col(MEASURES[name])
        exceeds_cuts = [value > cut for cut, _ in cuts[name]]
        if name == "frequency":
            exceeds_cuts = [
                (value > cut) | ((value == cut) & (F.col("customer_id") > cut_id))
                for cut, cut_id in cuts[name]
            ]
        return sum((condition.cast("int") for condition in exceeds_cuts), F.lit(1))

    binned = measures.withColumns(
        {
            "r": BINS + 1 - assign_bin("recency"),
            "f": assign_bin("frequency"),
            "m": assign_bin("monetary"),
        }
    )
    return binned.withColumn(
        "rfm_score", F.col("r") * 100 + F.col("f") * 10 + F.col("m")
    )


def quintile_edges(measures: DataFrame) -> DataFrame:
    """Return the six edges of each measure, flagging any that duplicate the previous edge."""
    rows = [
        (name, index, float(edge), index > 0 and edge == edges[index - 1])
        for name, edges in Quintiles.of(measures).edges().items()
        for index, edge in enumerate(edges)
    ]
    return create_literal_df(
        measures.sparkSession,
        rows,
        "measure string, edge_no int, edge double, repeated boolean",
    )


def quarterly_measures(priced_sales: DataFrame) -> DataFrame:
    """Compute each customer's measures as of the end of every quarter that has sales.

    Sales are aggregated once into quarterly increments, then accumulated with running sums.
    """
    sales = priced_sales.withColumn("quarter", quarter_end("transaction_date"))
    quarterly_spend = sales.groupBy("customer_id", "quarter").agg(
        F.max("transaction_date").alias("last_date"), F.sum("cents").alias("cents")
    )
    # Count an order that appears in several quarters once, in the earliest.
    by_order = sales.dropna(subset=["transaction_id"]).groupBy(
        "customer_id", "transaction_id"
    )
    new_orders = (
        by_order.agg(F.min("quarter").alias("quarter"))
        .groupBy("customer_id", "quarter")
        .count()
    )
    increments = materialize(
        quarterly_spend.join(new_orders, ["customer_id", "quarter"], "left")
    )
    quarters = sorted(
        row[0] for row in increments.select(F.unix_date("quarter")).distinct().collect()
    )

    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    running_totals = increments.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "last_date",
        F.coalesce(F.sum("count").over(customer_window), F.lit(0)).alias("frequency"),
        F.coalesce(F.sum("cents").over(customer_window), F.lit(0)).alias("cents"),
        F.col("quarter").alias("since"),
        F.lead("quarter").over(customer_window).alias("until"),
    )
    all_quarters = F.array(
        *(date_from_epoch_days(epoch_day) for epoch_day in quarters)
    ).cast("array<date>")
    effective_quarters = F.filter(
        all_quarters,
        lambda end: (end >= F.col("since"))
        & F.coalesce(end < F.col("until"), F.lit(True)),
    )
    history = running_totals.withColumn("quarter_end", F.explode(effective_quarters))
    return history.select(
        "quarter_end",
        "customer_id",
        F.datediff("quarter_end", "last_date").alias("recency"),
        "frequency",
        "cents",
    )


def customer_monetary_values(priced_sales: DataFrame) -> DataFrame:
    """Return only customer_id and monetary, avoiding the distinct count that frequency needs."""
    by_customer = priced_sales.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id"
    )
    return by_customer.agg(sum_cents_as_money("cents").alias("monetary"))


def top_customers(spend: DataFrame, count: int = 5) -> DataFrame:
    """Return the top customers by monetary value, ranked from 1, with ties broken by ascending customer_id."""
    sort_key = F.struct(
        (-F.col("monetary")).alias("falling"), "customer_id", "monetary"
    )
    top_spenders = spend.orderBy(F.desc("monetary"), "customer_id").limit(count)
    ranked = top_spenders.agg(F.sort_array(F.collect_list(sort_key)).alias("best"))
    return ranked.select(F.posexplode("best").alias("index", "customer")).select(
        (F.col("index") + 1).alias("position"),
        "customer.customer_id",
        F.col("customer.customer_id").cast("string").alias("customer_label"),
        "customer.monetary",
    )


def scatter_points(scores: DataFrame) -> DataFrame:
    size = F.col("monetary").cast("double") / SPEND_PER_POINT
    return scores.select(
        "customer_id", "recency", "frequency", size.alias("point_size"), "rfm_score"
    )


def _edge_neighbours_from_histogram(histogram: Mapping[int, int]) -> list[Neighbour]:
    """Return the lower neighbours of all edges, then the upper ones, given the customer count per value."""
    values = sorted(histogram)
    cumulative_counts = list(accumulate(histogram[value] for value in values))
    positions = [
        Fraction((cumulative_counts[-1] - 1) * edge, BINS) for edge in range(BINS + 1)
    ]
    return [
        (values[bisect_right(cumulative_counts, round_fn(pos))], None)
        for round_fn in (math.floor, math.ceil)
        for pos in positions
    ]


def _edge_neighbours_from_sort(measures: DataFrame) -> dict[str, list[Neighbour]]:
    """Return the lower neighbours of all edges, then the upper ones, for frequency and monetary value."""
    names = ["frequency", "monetary"]
    neighbour_rows = select_rows_at_positions(
        _unpivot_measures(measures, names),
        ["value", "customer_id"],
        lambda size: [
            position_fn(size, edge, BINS)
            for position_fn in (floor_position, ceil_position)
            for edge in range(BINS + 1)
        ],
        by=["measure"],
    )
    neighbours = {name: [] for name in names}
    for row in sorted(neighbour_rows.collect(), key=lambda row: row.pick):
        neighbours[names[row.measure]].append((row.value, row.customer_id))
    return neighbours


def _unpivot_measures(
    measures: DataFrame, names: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Unpivot to one row per customer and measure, so a single sort covers all the given measures."""
    values = F.array(*(F.col(MEASURES[name]).cast("bigint") for name in names))
    return measures.select(
        *extra_cols, "customer_id", F.posexplode(values).alias("measure", "value")
    )
