"""Traversals of forests of any depth, represented as one ``(node, parent)`` row per non-root node.

Both traversals use pointer jumping, so a chain of a million nodes takes about twenty iterations. Joins on an ancestor
are salted, so the descendants of one viral post are distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.joins import salted_join
from feedmill.operators.reshape import union_by_name
from feedmill.sources.scratch import Scratch, materialize

_AGGREGATE_FUNCTIONS = {
    "children": F.sum,
    "descendants": F.sum,
    "height": F.max,
    "latest": F.max,
    "labels": F.sum,
}


def _jump_to_ancestors(pending: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Advance each node's ``root`` to its farthest known ancestor, setting ``arrived`` once it is the true root."""
    ancestors = all_nodes.selectExpr(
        "node AS root",
        "root AS next_root",
        "depth AS next_depth",
        "arrived AS next_arrived",
    )
    return salted_join(pending, ancestors, "root", "node", "left").selectExpr(
        "node",
        "parent",
        "coalesce(next_root, root) AS root",
        "depth + coalesce(next_depth, 0) AS depth",
        "coalesce(next_arrived, true) AS arrived",
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``parent``, the ``root`` of its tree and its ``depth``."""
    with Scratch(edges.sparkSession, "roots") as scratch:
        initial = edges.selectExpr(
            "node", "parent", "parent AS root", "1 AS depth", "false AS arrived"
        )
        pending, remaining = scratch.store_counted(initial)
        resolved = pending.limit(0)
        while remaining:
            updated, remaining = scratch.store_counted(
                _jump_to_ancestors(pending, pending.union(resolved)), ~F.col("arrived")
            )
            resolved, pending = resolved.union(
                updated.filter("arrived")
            ), updated.filter("NOT arrived")
        return materialize(resolved.drop("arrived"))


def _build_jump_tables(edges: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Build binary lifting tables of each node's ``ancestor`` 1, 2, 4, ... levels up, until no node has one."""
    tables = [edges.selectExpr("node", "parent AS ancestor")]
    while True:
        doubled = salted_join(
            tables[-1], tables[-1].toDF("ancestor", "beyond"), "ancestor", "node"
        )
        jumps, jump_count = scratch.store_counted(
            doubled.selectExpr("node", "beyond AS ancestor")
        )
        if not jump_count:
            return tables
        tables.append(jumps)


def _merge_partial_aggregates(partials: DataFrame, *keys: str) -> DataFrame:
    return partials.groupBy(*keys).agg(
        *(
            _AGGREGATE_FUNCTIONS[name](name).alias(name)
            for name in partials.columns
            if name in _AGGREGATE_FUNCTIONS
        )
    )


def _aggregate_subtrees(
    partials: DataFrame, jump_tables: list[DataFrame], scratch: Scratch
) -> DataFrame:
    """Merge each node's partial aggregates with those of all its descendants."""
    for level, jumps in enumerate(jump_tables):
        propagated = (
            partials.join(jumps, "node")
            .withColumn("node", F.col("ancestor"))
            .drop("ancestor", "children")
        )
        if "height" in partials.columns:
            propagated = propagated.withColumn("height", F.col("height") + 2**level)
        partials = scratch.store(
            _merge_partial_aggregates(
                partials.unionByName(propagated, allowMissingColumns=True), "node"
            )
        )
    return partials


def _compute_distinct_label_deltas(
    edges: DataFrame, subtree_sizes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute deltas whose sum over a node's subtree is the number of distinct labels among its descendants.

    Heavy path decomposition splits the forest into paths that follow each node's largest child (Sleator and Tarjan,
    1983), so a label crosses only O(log n) paths to reach the root. On each path it adds +1 at the deepest node that
    has a descendant with that label, and -1 at the parent of the path's top node.
    """
    heavy_child = F.max(F.struct("descendants", "node"))["node"].alias("node")
    heavy_edges = (
        edges.join(subtree_sizes, "node", "left").groupBy("parent").agg(heavy_child)
    )
    paths = find_roots(heavy_edges).select("node", "root", "depth")
    path_parents = edges.selectExpr("node AS path", "parent AS exit")

    frontier = edges.selectExpr("parent AS node", "label").dropna()
    remaining = True
    visits = []
    while remaining:
        deepest = scratch.store(
            salted_join(frontier.distinct(), paths, "node", "label", "left")
            .groupBy(F.coalesce("root", "node").alias("path"), "label")
            .agg(F.max(F.struct("depth", "node")).alias("lowest"))
        )
        with_parents = salted_join(deepest, path_parents, "path", "label", "left")
        visited, remaining = scratch.store_counted(with_parents, F.isnotnull("exit"))
        visits.append(visited)
        frontier = visited.selectExpr("exit AS node", "label").dropna()

    path_labels = (
        union_by_name(visits)
        .groupBy("path", "label", "exit")
        .agg(F.max("lowest").alias("lowest"))
    )
    return path_labels.selectExpr(
        "stack(2, lowest.node, 1L, exit, -1L) AS (node, labels)"
    ).dropna()


def summarize_descendants(edges: DataFrame) -> DataFrame:
    """Compute descendant statistics for each node that has children.

    Edges also carry the child's ``label`` and ``time``. The result has ``children``, ``descendants``, ``height``, the
    ``latest`` time and the number of distinct non-null ``labels``. Propagating the labels themselves to all ancestors
    would take quadratic space on a deep chain, so they are counted separately.
    """
    with Scratch(edges.sparkSession, "descendants") as scratch:
        edges = scratch.store(edges)
        jump_tables = _build_jump_tables(edges, scratch)
        child_stats = edges.selectExpr(
            "parent AS node",
            "1L AS children",
            "1L AS descendants",
            "1 AS height",
            "time AS latest",
        )
        summaries = _aggregate_subtrees(child_stats, jump_tables, scratch)
        deltas = scratch.store(
            _merge_partial_aggregates(
                _compute_distinct_label_deltas(edges, summaries, scratch), "node"
            )
        )
        label_counts = _aggregate_subtrees(deltas, jump_tables, scratch)
        return materialize(
            summaries.join(label_counts, "node", "left").fillna({"labels": 0})
        )
