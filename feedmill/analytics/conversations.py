"""Reports on reply threads, share cascades and post edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions import utc
from feedmill.functions.columns import size_or_zero
from feedmill.functions.posts import QUOTE, REPLY, RETWEET, has_link, linked_ids
from feedmill.ingest.deliveries import latest_posts
from feedmill.operators.forests import find_roots, summarize_descendants
from feedmill.operators.joins import skew_join
from feedmill.sources.scratch import materialize


def summary(landing: DataFrame) -> DataFrame:
    """Summarize size, participants, duration and time to first reply for each conversation that has a reply."""
    posts = latest_posts(
        landing,
        "conversation_id",
        "author_id",
        "created_at",
        has_link(REPLY).alias("is_reply"),
    )
    is_root = F.col("id") == F.col("conversation_id")
    root_created_at = F.max(F.when(is_root, F.col("created_at")))
    first_reply_at = F.min(F.when(F.col("is_reply"), F.col("created_at")))
    return (
        posts.filter("conversation_id IS NOT NULL")
        .groupBy("conversation_id")
        .agg(
            F.count("*").alias("post_count"),
            F.count_if("is_reply").alias("reply_count"),
            F.count_distinct("author_id").alias("author_count"),
            F.min("created_at").alias("first_post_at"),
            F.max("created_at").alias("last_post_at"),
            F.bool_or(is_root).alias("has_root"),
            F.max(F.when(is_root, F.col("author_id"))).alias("root_author_id"),
            utc.seconds_between(root_created_at, first_reply_at).alias(
                "first_reply_seconds"
            ),
        )
        .filter("reply_count > 0")
    )


def _posts_with_parent(
    landing: DataFrame, link_types: tuple[str, ...], *columns: str
) -> DataFrame:
    """Return posts with ``parent`` set to the id referenced by their first link matching ``link_types``."""
    return latest_posts(
        landing,
        F.get(linked_ids(*link_types), 0).alias("parent"),
        "created_at",
        *columns
    )


def _acyclic_parent_edges(posts: DataFrame) -> DataFrame:
    """Return edges whose parent was collected and is strictly older than the child, which rules out cycles."""
    parents = posts.selectExpr("id AS parent", "created_at AS parent_at")
    return (
        skew_join(posts, parents, ["parent"])
        .filter("parent_at < created_at")
        .withColumnRenamed("id", "node")
    )


def thread_depths(landing: DataFrame) -> DataFrame:
    """Return each post's parent, root (topmost collected ancestor) and depth in its reply tree."""
    posts = materialize(_posts_with_parent(landing, (REPLY,)))
    return (
        posts.selectExpr("id AS node")
        .join(find_roots(_acyclic_parent_edges(posts)), "node", "left")
        .fillna({"depth": 0})
        .selectExpr(
            "node AS tweet_id",
            "parent AS parent_id",
            "coalesce(root, node) AS root_id",
            "depth",
        )
    )


def share_cascades(landing: DataFrame) -> DataFrame:
    """Summarize the retweet and quote cascade of each shared post, including transitive shares."""
    shares = _acyclic_parent_edges(
        _posts_with_parent(landing, (RETWEET, QUOTE), "author_id")
    )
    edges = shares.selectExpr(
        "node", "parent", "author_id AS label", "created_at AS time"
    )
    return summarize_descendants(edges).selectExpr(
        "node AS tweet_id",
        "children AS direct_shares",
        "descendants AS total_shares",
        "height AS max_depth",
        "labels AS sharer_count",
        "latest AS last_share_at",
    )


def latest_edits(landing: DataFrame) -> DataFrame:
    """Return the latest collected version of each original post, so that an edited post counts once."""
    history_column = "edit_history_tweet_ids"
    posts = latest_posts(
        landing,
        F.coalesce(F.get(history_column, 0), "id").alias("original_id"),
        F.greatest(size_or_zero(history_column), F.lit(1)).alias("version"),
        "created_at",
        "text",
    )
    return (
        posts.groupBy("original_id")
        .agg(
            F.max(F.struct("version", "created_at", "id", "text")).alias("newest"),
            F.count("*").alias("collected_versions"),
            F.bool_or(F.col("id") == F.col("original_id")).alias("has_original"),
        )
        .selectExpr(
            "original_id",
            "newest.id AS tweet_id",
            "newest.version",
            "newest.created_at",
            "newest.text",
            "collected_versions",
            "has_original",
        )
    )
