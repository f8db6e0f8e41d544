"""Suggest hashtags to authors based on what their peers use.

Peers are authors whose hashtags mostly belong to the same topic community. Hashtags are ranked once per community,
and each author is joined to only as many top ranks as needed, which avoids pairwise comparison of authors.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import distinct_items
from feedmill.ingest.deliveries import latest_posts
from feedmill.operators.contraction import modularity_communities
from feedmill.operators.execution import get_shuffle_partitions
from feedmill.operators.joins import skew_join
from feedmill.operators.ranking import top_k_per_group
from feedmill.operators.sequences import (
    RANGE_COLUMN,
    add_row_number_by_block,
    with_order_range,
)
from feedmill.sources.scratch import Scratch, materialize

MIN_SHARED_POSTS = 3

# Weight of global popularity, as a pseudo-count of peers. It smooths the rankings of small communities.
POPULARITY_WEIGHT = 20

# Fallback peer group of all authors. It supplies the hashtags that an author's own peers have not used.
_GLOBAL_PEER_GROUP = 0
_PAGE_SIZE = 1000


def _neighbouring_hashtags(posts: DataFrame) -> DataFrame:
    """Return weighted edges between frequently adjacent hashtags, wrapping around from a post's last to its first.

    Each post contributes at most one edge per hashtag while still connecting all of its hashtags.
    """
    next_hashtag = "if(size(hashtags) > 2, hashtags[(at + 1) % size(hashtags)], get(hashtags, at + 1))"
    return (
        posts.selectExpr(
            f"inline(transform(hashtags, (own, at) -> struct(own AS own, {next_hashtag} AS next)))"
        )
        .filter("next IS NOT NULL")
        .groupBy(
            F.least("own", "next").alias("first"),
            F.greatest("own", "next").alias("second"),
        )
        .agg(F.count("*").alias("weight"))
        .filter(F.col("weight") >= MIN_SHARED_POSTS)
    )


def _peer_groups(
    usage: DataFrame, popularity: DataFrame, communities: DataFrame
) -> DataFrame:
    """Return each author's main community, down-weighting widely used hashtags because they carry little signal.

    Weights are integers, so that their sum does not depend on row order.
    """
    topics = communities.selectExpr("node AS hashtag", "xxhash64(group) AS peers")
    return (
        skew_join(usage, popularity.join(topics, "hashtag"), ["hashtag"])
        .groupBy("author_id", "peers")
        .agg(F.expr("sum(posts * ceil(-1000 * ln(share))) AS affinity"))
        .groupBy("author_id")
        .agg(F.max(F.struct("affinity", "peers"))["peers"].alias("peers"))
    )


def _scores(
    usage: DataFrame, peer_groups: DataFrame, candidates: DataFrame
) -> DataFrame:
    peer_counts = (
        skew_join(usage, peer_groups, ["author_id"]).groupBy("peers", "hashtag").count()
    )
    peer_candidates = peer_counts.join(candidates, "hashtag")
    global_candidates = candidates.withColumns(
        {"peers": F.lit(_GLOBAL_PEER_GROUP), "count": F.lit(0)}
    )
    score = F.col("count") + POPULARITY_WEIGHT * F.col("share")
    return peer_candidates.unionByName(global_candidates).select(
        "peers", "hashtag", score.alias("score")
    )


def _rankings(scores: DataFrame) -> DataFrame:
    bucketed = with_order_range(scores.withColumn("cost", -F.col("score")), "cost")
    ordered = bucketed.withColumn("order", F.struct("cost", "hashtag"))
    return add_row_number_by_block(
        ordered, ["peers"], [RANGE_COLUMN], "order", "place"
    ).select("peers", "place", "hashtag", "score")


def _candidate_ranks(usage: DataFrame, peer_groups: DataFrame, k: int) -> DataFrame:
    """Generate ranks 1 to n + k for an author who used n hashtags, enough to cover a ranking's top ``k`` unused."""
    depths = usage.groupBy("author_id").agg((F.count("*") + k).alias("depth"))
    pages = depths.join(peer_groups, "author_id", "left").selectExpr(
        "*", f"explode(sequence(1, depth, {_PAGE_SIZE})) AS page_start"
    )
    page_end = F.least(F.col("page_start") + _PAGE_SIZE - 1, "depth")
    return (
        pages.repartition(get_shuffle_partitions(usage.sparkSession))
        .withColumn(
            "peers",
            F.explode(distinct_items(F.array("peers", F.lit(_GLOBAL_PEER_GROUP)))),
        )
        .select(
            "author_id",
            "peers",
            F.explode(F.sequence("page_start", page_end)).alias("place"),
        )
    )


def suggest_hashtags(
    landing: DataFrame, cutoff: datetime, k: int = 5, min_authors: int = 3
) -> DataFrame:
    """Return the top ``k`` unused hashtags for each author who used a hashtag before ``cutoff``.

    Only hashtags used by at least ``min_authors`` authors are suggested. Posts from ``cutoff`` onwards are ignored.
    """
    posts = latest_posts(
        landing, "author_id", "created_at", distinct_items("hashtags").alias("hashtags")
    )
    with Scratch(landing.sparkSession, "suggestions") as scratch:
        history = scratch.store(
            posts.filter(
                F.isnotnull("author_id") & (F.col("created_at") < cutoff)
            ).select("author_id", "hashtags")
        )
        author_hashtags = history.select(
            "author_id", F.explode("hashtags").alias("hashtag")
        )
        usage = scratch.store(
            author_hashtags.groupBy("author_id", "hashtag").agg(
                F.count("*").alias("posts")
            )
        )
        total_authors = usage.select("author_id").distinct().count()
        authors = F.count("*")
        popularity = usage.groupBy("hashtag").agg(
            authors.alias("authors"), (authors / total_authors).alias("share")
        )
        communities = modularity_communities(
            scratch.store(_neighbouring_hashtags(history))
        )

        peer_groups = scratch.store(_peer_groups(usage, popularity, communities))
        scores = scratch.store(
            _scores(
                usage, peer_groups, popularity.filter(F.col("authors") >= min_authors)
            )
        )
        candidates = (
            _candidate_ranks(usage, peer_groups, k)
            .transform(skew_join, _rankings(scores), ["peers", "place"])
            .groupBy("author_id", "hashtag")
            .agg(F.max("score").alias("score"))
            .join(usage, ["author_id", "hashtag"], "left_anti")
        )
        suggestions = top_k_per_group(
            candidates, ["author_id"], k, F.desc("score"), "hashtag"
        )
        return materialize(suggestions.select("author_id", "rank", "hashtag", "score"))
