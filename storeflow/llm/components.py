"""Connected components for graphs of any size, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.scratch import Scratch


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each connected `node` to `root`, the smallest node in its component. Roots themselves are omitted.

    `edges` has columns `low` and `high`, with low < high. In each iteration, a node's parent is its smallest
    neighbour, if smaller than the node. The edge to the parent is redirected to the grandparent, and every other
    edge to its endpoints' parents. Path lengths halve and the edge count never grows, until only stars remain.
    No step collects a node's adjacency list, and each iteration is written to `scratch` to truncate lineage.
    """
    edges = scratch.keep(edges.select("low", "high").distinct())
    while True:
        parents = scratch.keep(edges.groupBy("high").agg(F.min("low").alias("parent")))
        with_parents = join_dimension(
            edges, parents, "high", "inner", spread_by=["low"]
        )
        with_parents = join_dimension(
            with_parents,
            parents.toDF("low", "low_parent"),
            "low",
            keys_like=edges,
            spread_by=["high"],
        )
        is_parent_edge = F.col("low") == F.col("parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        dst = F.coalesce("low_parent", "low")
        next_edges = with_parents.groupBy(
            F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
        ).agg(
            F.bool_or(~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved")
        )
        edges = scratch.keep(next_edges.filter("low < high"))
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
