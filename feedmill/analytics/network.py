"""Reports on the user interaction graph of mentions, replies, retweets and quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.columns import distinct_items
from feedmill.functions.posts import QUOTE, RETWEET, linked_ids, mentioned_ids
from feedmill.ingest.deliveries import latest_posts
from feedmill.operators.contraction import connected_components
from feedmill.operators.joins import skew_join
from feedmill.operators.pagerank import pagerank


def _targets_by_kind(posts: DataFrame, target_col: str, **targets: Column) -> DataFrame:
    """Explode the ``targets`` arrays into one row per post, interaction ``kind`` and target id."""
    entries = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), ids.alias(target_col))
            for kind, ids in targets.items()
        )
    )
    interactions = posts.select(
        "id", F.col("author_id").alias("source_id"), "created_at", F.inline(entries)
    )
    return interactions.withColumn(target_col, F.explode(target_col))


def interaction_edges(landing: DataFrame) -> DataFrame:
    """Count posts per source user, target user and interaction kind, and flag edges with a reverse edge of any kind."""
    posts = latest_posts(
        landing,
        "author_id",
        "created_at",
        "in_reply_to_user_id",
        distinct_items(mentioned_ids()).alias("mentioned"),
        linked_ids(RETWEET).alias("retweeted"),
        linked_ids(QUOTE).alias("quoted"),
    )
    direct = _targets_by_kind(
        posts,
        "target_id",
        mention=F.col("mentioned"),
        reply=F.array("in_reply_to_user_id"),
    )
    shares = (
        _targets_by_kind(
            posts, "shared_id", retweet=F.col("retweeted"), quote=F.col("quoted")
        )
        .transform(
            skew_join,
            posts.selectExpr("id AS shared_id", "author_id AS target_id"),
            ["shared_id"],
        )
        .drop("shared_id")
        .distinct()
    )
    # Each window partition has at most eight rows: four interaction kinds in two directions.
    pair_window = Window.partitionBy(
        F.least("source_id", "target_id"), F.greatest("source_id", "target_id")
    )
    return (
        direct.unionByName(shares)
        .filter("source_id != target_id")
        .groupBy("source_id", "target_id", "kind")
        .agg(
            F.count("*").alias("post_count"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .withColumn(
            "is_mutual",
            F.min("source_id").over(pair_window)
            != F.max("source_id").over(pair_window),
        )
    )


def influence(landing: DataFrame) -> DataFrame:
    """Compute each user's PageRank (within 1% of the converged value) and in-degree in the mention graph."""
    posts = latest_posts(
        landing, "author_id", distinct_items(mentioned_ids()).alias("mentioned")
    )
    mentions = posts.select(
        F.col("author_id").alias("source"), F.explode("mentioned").alias("target")
    )
    edges = (
        mentions.filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(edges).toDF("user_id", "score", "mentioned_by")


def reply_components(landing: DataFrame) -> DataFrame:
    """Find the connected components of the reply graph, each labelled with its smallest user id."""
    replies = latest_posts(
        landing,
        F.col("author_id").alias("first"),
        F.col("in_reply_to_user_id").alias("second"),
    )
    return connected_components(replies.filter("first != second")).toDF(
        "user_id", "component_id", "component_size"
    )
