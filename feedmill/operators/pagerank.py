"""Weighted PageRank that converges on a proven error bound instead of running a fixed number of passes.

Up to a common factor, the ranks solve ``score = 1 + damping * (sum of incoming contributions)``. Every node has a
``score`` and a residual for that equation, stored as ``pending``. Pushing a residual propagates a damped share along
the outgoing edges (Andersen, Chung and Lang, 2006). Negligible residuals are skipped, so later steps use few edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.execution import cached, get_shuffle_partitions
from feedmill.operators.joins import lookup_join
from feedmill.sources.scratch import Scratch, materialize

# Split each node's outgoing edges into shards of about this size to avoid task skew on high-degree nodes.
SHARD_EDGES = 100_000

STEPS_PER_PASS = 4

# Rescaling halves the pass count in practice, but convergence is only guaranteed without it, so limit it to early passes.
RESCALED_PASSES = 16


def _compute_node_stats(edges: DataFrame, shard_edges: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, out_weight)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("out_weight").alias("out_weight"),
        F.expr(f"count(out_weight) DIV {shard_edges} + 1 AS shards"),
        F.count_if(F.isnull("out_weight")).alias("in_degree"),
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability as ``share``.

    Every node also gets a self-loop with a null share, which carries its score and unpushed residual to the next step.
    """
    targets = nodes.selectExpr("node AS target", "shards AS target_shards", "in_degree")
    transitions = (
        lookup_join(
            edges,
            nodes.selectExpr("node AS source", "out_weight", "shards"),
            "source",
            "shards",
        )
        .transform(lookup_join, targets, "target", "in_degree")
        .selectExpr(
            "source AS node",
            "pmod(xxhash64(target), shards) AS shard",
            "target",
            "target_shards",
            f"{damping!r}D * weight / out_weight AS share",
        )
    )
    return transitions.union(
        nodes.selectExpr("node", "0L", "node AS target", "shards", "NULL")
    )


def _push_residuals(
    state: DataFrame, transitions: DataFrame, negligible: float
) -> DataFrame:
    """Push every residual whose absolute value exceeds ``negligible``."""
    sharded_state = state.selectExpr(
        "*",
        f"if(abs(pending) > {negligible!r}D, pending, 0) AS sent",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    return (
        transitions.join(sharded_state.hint("shuffle_hash"), ["node", "shard"])
        .filter("share IS NULL OR sent != 0")
        .groupBy("target", "target_shards")
        .agg(
            F.expr("sum(if(share IS NULL, score + sent, 0))"),
            F.expr("sum(coalesce(sent * share, pending - sent))"),
        )
        .toDF("node", "shards", "score", "pending")
    )


def _run_pass(state: DataFrame, transitions: DataFrame, negligible: float) -> DataFrame:
    """Run ``STEPS_PER_PASS`` push steps from the active nodes, then merge the result with the inactive nodes' state."""
    is_active = F.abs("pending") > negligible
    active_state = state.filter(is_active)
    for _ in range(STEPS_PER_PASS):
        active_state = _push_residuals(active_state, transitions, negligible)
    combined = (
        active_state.union(state.filter(~is_active))
        .groupBy("node", "shards")
        .sum("score", "pending")
    )
    return combined.toDF(*state.columns)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 0.009,
    shard_edges: int = SHARD_EDGES,
) -> DataFrame:
    """Return ``node``, ``score`` and ``in_degree`` for distinct ``(source, target, weight)`` edges. Scores sum to 1.

    Dangling nodes distribute their score across all nodes. The solution is a non-negative linear function of each
    node's initial residual of 1, so when all residuals lie between ``low`` and ``high``, the relative error of every
    score is at most ``(high - low) / (1 - high)``.
    """
    with Scratch(edges.sparkSession, "pagerank") as scratch:
        edges = scratch.store(edges)
        nodes, node_count = scratch.store_counted(
            _compute_node_stats(edges, shard_edges)
        )
        state, score_sum = (
            nodes.selectExpr("node", "shards", "0D AS score", "1D AS pending"),
            1.0,
        )
        stored_transitions = scratch.store(_build_transitions(edges, nodes, damping))
        # Partition the edges by join key once to avoid shuffling them on every step.
        with cached(
            stored_transitions.repartition(
                get_shuffle_partitions(scratch.spark), "node", "shard"
            )
        ) as transitions:
            passes, converged = 0, transitions.count() == 0
            while not converged:
                state = _run_pass(state, transitions, negligible=relative_error / 5)
                metrics = map(
                    F.expr,
                    ("min(pending)", "max(pending)", "sum(pending)", "sum(score)"),
                )
                state, (low, high, residual_sum, score_sum) = scratch.store_measured(
                    state, *metrics
                )
                passes, converged = passes + 1, high - low < relative_error * (1 - high)
                if not converged and passes <= RESCALED_PASSES:
                    # Rescale the scores so that the residuals sum to zero.
                    factor = f"{node_count / (node_count - residual_sum)!r}D"
                    state = state.selectExpr(
                        "node",
                        "shards",
                        f"{factor} * score AS score",
                        f"1 - {factor} * (1 - pending) AS pending",
                    )
        ranks = state.select("node", (F.col("score") / score_sum).alias("score"))
        return materialize(ranks.join(nodes.select("node", "in_degree"), "node"))
