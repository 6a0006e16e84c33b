"""Convert reply trees into training conversations using only DataFrame functions.

Each leaf defines one root-to-leaf path. Self-joins accumulate path lengths and scores by pointer doubling,
so a tree of depth d takes log2(d) joins and no path is ever collected into a list. The same jump tables,
from the longest jump down, then reconstruct the selected paths. Texts are joined in only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.llm.chat_template import ChatTemplate
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.ranking import with_lag_and_lead
from storeflow.toolkit.scratch import Scratch, materialize

BRANCH_KEY = ["tree_id", "branch"]
BRANCH_FACTS = ["leaf_id", "branch_score"]
BRANCH_COLUMNS = BRANCH_KEY + BRANCH_FACTS

# Spark pushes rank limits up to this size down into each task, before the shuffle.
_SMALL_BRANCH_LIMIT = 1000


def format_branches(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Return one row per path from `select_best_paths`, with `BRANCH_COLUMNS` and the `ChatTemplate.format` columns."""
    return template.format(
        select_best_paths(messages, branches), BRANCH_KEY, BRANCH_FACTS
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top `branches` paths, or on all paths if `branches` is None.

    `messages` has tree_id, message_id, parent_id, role, text and score. The result has `BRANCH_COLUMNS`,
    position, role and text. A path's score is the mean of its message scores, treating null and NaN as 0.
    `branch` ranks a tree's paths from 1; ties go to the longer path, then to the smaller leaf id.

    A message with a null or missing parent is a root. Messages without an id, and those in or descended
    from a cycle, are dropped. Duplicate ids are resolved by highest score, with a hash as the tiebreaker.
    Null tree ids form their own tree, and extra columns are ignored.
    """
    # Match a stored table's nullability, since a cast in the final join would shuffle the texts again.
    node_type = messages.select("tree_id", "message_id").schema.toNullable()
    node, parent = (
        F.struct("tree_id", name).cast(node_type)
        for name in ("message_id", "parent_id")
    )
    valid_messages = messages.filter(F.col("message_id").isNotNull()).select(
        node.alias("node"),
        F.when(F.col("parent_id").isNotNull(), parent).alias("parent"),
        F.nanvl(F.zeroifnull(F.col("score").cast("double")), F.lit(0.0)).alias("score"),
        F.xxhash64(F.col("role").isNull(), "role", "text").alias("version"),
        "role",
        "text",
    )
    with Scratch(messages.sparkSession) as scratch:
        best_version = F.max(F.struct("score", "version", "parent")).alias("best")
        nodes = scratch.keep(
            valid_messages.groupBy("node").agg(best_version).select("node", "best.*")
        )
        *jump_tables, path_totals = _build_jump_tables(nodes, scratch)
        parents = nodes.select(F.col("parent").alias("node")).distinct()
        path_nodes = _select_top_leaves(
            path_totals.filter(F.col("above").isNull()).join(
                parents, "node", "left_anti"
            ),
            branches,
        )
        for level, jump_table in reversed(list(enumerate(jump_tables))):
            path_nodes = _with_ancestors(
                _join_on_node(
                    path_nodes, jump_table.select("node", "above"), branches, scratch
                ),
                1 << level,
            )
        path_nodes = materialize(
            _join_on_node(
                path_nodes, nodes.select("node", "version"), branches, scratch
            )
        )
    texts = valid_messages.select("node", "version", "role", "text").dropDuplicates(
        ["node", "version"]
    )
    return join_dimension(
        path_nodes, texts, ["node", "version"], "inner", spread_by=["branch"]
    ).drop("node", "version")


def _build_jump_tables(nodes: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Build a table for each k = 0, 1, ... that maps every node to its 2^k-th ancestor (`above`), or null.

    `length` and `total` are the node count and score sum up to, but excluding, that ancestor.
    The last table covers the full path of every node that is connected to a root.
    """
    tables = [
        nodes.selectExpr("node", "parent AS above", "1L AS length", "score AS total")
    ]
    prev_remaining = None
    # If no more nodes reach their root in an iteration, only cycles remain.
    while (remaining := tables[-1].filter(F.col("above").isNotNull()).count()) not in (
        0,
        prev_remaining,
    ):
        table, prev_remaining = tables[-1], remaining
        ancestors = table.toDF("above", "further", "upper_length", "upper_total")
        doubled = join_dimension(
            table.filter(F.col("above").isNotNull()),
            ancestors,
            "above",
            spread_by=["node"],
        ).select(
            "node",
            F.col("further").alias("above"),
            (F.col("length") + F.zeroifnull("upper_length")).alias("length"),
            (F.col("total") + F.zeroifnull("upper_total")).alias("total"),
        )
        tables.append(
            scratch.keep(doubled.unionByName(table.filter(F.col("above").isNull())))
        )
    return tables


def _select_top_leaves(leaves: DataFrame, branches: int | None) -> DataFrame:
    """Return the leaf of each top-ranked path, without sending all leaves of a large tree to a single task."""
    scored_leaves = leaves.select(
        "node.tree_id",
        F.col("node.message_id").alias("leaf_id"),
        (F.col("total") / F.col("length")).alias("branch_score"),
        "length",
        "node",
    )
    sort_order = [F.desc("branch_score"), F.desc("length"), "leaf_id"]
    if _is_small_branch_count(branches):
        ranked = scored_leaves.withColumn(
            "branch",
            F.row_number().over(Window.partitionBy("tree_id").orderBy(sort_order)),
        )
    else:
        # Wrap the tree id in a struct to make the key null-safe.
        numbered = with_lag_and_lead(
            scored_leaves.withColumn("tree", F.struct("tree_id")),
            ["tree"],
            sort_order,
            "leaf_id",
        )
        ranked = numbered.withColumn("branch", F.col("position").cast("int"))
    top_leaves = (
        ranked if branches is None else ranked.filter(F.col("branch") <= branches)
    )
    return top_leaves.select(
        *BRANCH_COLUMNS, (F.col("length") - 1).alias("position"), "node"
    )


def _is_small_branch_count(branches: int | None) -> bool:
    return branches is not None and branches <= _SMALL_BRANCH_LIMIT


def _join_on_node(
    path_nodes: DataFrame, lookup: DataFrame, branches: int | None, scratch: Scratch
) -> DataFrame:
    """Join path nodes to a lookup table with one row per node.

    A node is on at most `branches` paths, so skew handling is only needed when that limit is large or None.
    """
    if _is_small_branch_count(branches):
        return path_nodes.join(lookup, "node")
    return join_dimension(
        scratch.keep(path_nodes), lookup, "node", "inner", spread_by=["branch"]
    )


def _with_ancestors(path_nodes: DataFrame, distance: int) -> DataFrame:
    """Add a row for each node's ancestor (`above`) at the given `distance`, if the path is long enough."""
    current = F.struct("position", "node")
    ancestor = F.struct(
        (F.col("position") - distance).alias("position"), F.col("above").alias("node")
    )
    with_ancestor = F.when(F.col("position") >= distance, F.array(current, ancestor))
    return path_nodes.select(
        *BRANCH_COLUMNS, F.inline(with_ancestor.otherwise(F.array(current)))
    )
