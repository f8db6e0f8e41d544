"""Connected components and modularity-based community detection by iterative graph contraction.

Each iteration merges neighbouring nodes. The merges are mapped back to the original nodes only once, at the end.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.joins import skew_join
from feedmill.sources.scratch import Scratch, materialize

# Takes symmetric (node, neighbour, weight) links and the iteration number, and returns (node, leader) pairs to merge.
MergeSelector = Callable[[DataFrame, int, Scratch], DataFrame]

# Communities usually converge within this many iterations. If not, long chains of merges are blocking each other.
_PASSES_BEFORE_BREAKING_CHAINS = 3


def _sum_link_weights(links: DataFrame) -> DataFrame:
    return links.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    mapping = merges.selectExpr(f"node AS {column}", "leader AS new_name")
    return (
        skew_join(df, mapping, [column], "left")
        .withColumn(column, F.coalesce("new_name", column))
        .drop("new_name")
    )


def _contract_graph(edges: DataFrame, select_merges: MergeSelector) -> DataFrame:
    """Merge nodes until convergence. Return each ``node``, its ``strength``, and its group's minimum id and size."""
    symmetric_edges = edges.selectExpr(
        "stack(2, first, second, second, first) AS (node, neighbour)", "weight"
    )
    is_cross_group = F.col("node") != F.col("neighbour")
    with Scratch(edges.sparkSession, "contraction") as scratch:
        links, cross_group_count = scratch.store_counted(
            _sum_link_weights(symmetric_edges), is_cross_group
        )
        members = (
            links.groupBy("node")
            .agg(F.sum("weight").alias("strength"))
            .withColumn("label", F.col("node"))
        )
        for iteration in count():
            if not cross_group_count:
                break
            merges, merge_count = scratch.store_counted(
                select_merges(links, iteration, scratch)
            )
            if not merge_count:
                break
            members = _relabel_nodes(members, "label", merges)
            contracted = _sum_link_weights(
                _relabel_nodes(
                    _relabel_nodes(links, "node", merges), "neighbour", merges
                )
            )
            links, cross_group_count = scratch.store_counted(contracted, is_cross_group)
        members = materialize(members)
    groups = members.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return skew_join(members, groups, ["label"]).select(
        "node", "group", "size", "strength"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's ``group`` and ``size``, given undirected ``(first, second)`` edges.

    Every node points to its neighbour with the lowest hash, and is relabelled as that neighbour or that neighbour's
    own target, whichever hashes lower. Rehashing on each iteration shrinks any graph by a constant factor, including
    long paths (based on Boegeholz, Brand and Todor, 2020).
    """

    def select_merges(links: DataFrame, iteration: int, _scratch: Scratch) -> DataFrame:
        def by_hash(column: str) -> Column:
            return F.expr(
                f"struct(xxhash64({column}, {iteration}) AS hash, {column} AS id)"
            )

        pointers = (
            links.filter("node != neighbour")
            .groupBy("node")
            .agg(F.min(by_hash("neighbour"))["id"].alias("near"))
        )
        return (
            skew_join(pointers, pointers.toDF("near", "far"), ["near"])
            .select(
                "node", F.least(by_hash("near"), by_hash("far"))["id"].alias("leader")
            )
            .filter("leader != node")
        )

    return _contract_graph(edges.withColumn("weight", F.lit(1)), select_merges).drop(
        "strength"
    )


def _propose_merges(links: DataFrame, total_strength: int) -> DataFrame:
    """Propose each community's best neighbour by modularity gain as its ``leader``, if that neighbour is stronger."""
    strengths = (
        links.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("weight").alias("own"))
    )
    return (
        links.filter("node != neighbour")
        .transform(skew_join, strengths, ["node"])
        .transform(skew_join, strengths.toDF("neighbour", "other"), ["neighbour"])
        .withColumn("gain", F.expr(f"weight - double(own) * other / {total_strength}"))
        .filter("gain > 0")
        .groupBy("node", "own")
        .agg(F.max(F.struct("gain", "other", "neighbour")).alias("best"))
        .filter("own < best.other OR own = best.other AND node < best.neighbour")
        .selectExpr("node", "best.neighbour AS leader")
    )


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``group``, ``size`` and ``strength`` for undirected ``(first, second, weight)`` edges.

    Each community proposes a merge into the neighbour with the highest modularity gain. The merge is applied if that
    neighbour does not move, or merges into one that does not. Merges follow edges, so every community is connected.
    The result does not depend on partitioning or row order. The edges are read twice.
    """
    total_strength = 2 * (edges.agg(F.sum("weight")).first()[0] or 0)

    def select_merges(links: DataFrame, iteration: int, scratch: Scratch) -> DataFrame:
        merges = scratch.store(_propose_merges(links, total_strength))
        if iteration >= _PASSES_BEFORE_BREAKING_CHAINS:
            pinned_leaders = (
                merges.selectExpr("leader AS node")
                .filter(f"xxhash64(node, {iteration}) < 0")
                .distinct()
            )
            merges = merges.join(pinned_leaders, "node", "left_anti")
        return _relabel_nodes(merges, "leader", merges).join(
            merges.selectExpr("node AS leader"), "leader", "left_anti"
        )

    return _contract_graph(edges, select_merges)
