"""Hashtag usage reports. Matching is exact and case-sensitive, and each hashtag counts once per post."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions import utc
from feedmill.functions.columns import descending, distinct_items, or_zero
from feedmill.ingest.deliveries import latest_posts, post_hashtags
from feedmill.operators.contraction import modularity_communities
from feedmill.operators.joins import skew_join
from feedmill.operators.pairs import find_frequent_pairs
from feedmill.operators.ranking import top_k_per_group
from feedmill.sources.scratch import materialize

MIN_SHARED_POSTS = 3


def _daily_usage(landing: DataFrame) -> DataFrame:
    occurrences = post_hashtags(
        landing, utc.date_of("created_at").alias("post_date"), "author_id"
    )
    return occurrences.groupBy("post_date", "hashtag").agg(
        F.count("*").alias("post_count"),
        F.count_distinct("author_id").alias("author_count"),
    )


def daily_top(landing: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` hashtags with their previous-day rank, even if it was outside the top ``k``.

    The previous rank is computed by counting the hashtags ranked at or above it, which avoids a full sort per day.
    """
    daily = materialize(_daily_usage(landing))
    top_hashtags = top_k_per_group(
        daily, ["post_date"], k, F.desc("post_count"), "hashtag"
    )
    previous_day = daily.select(
        F.date_add("post_date", 1).alias("post_date"),
        "hashtag",
        descending("post_count").alias("standing"),
    )
    # The collected list holds at most k hashtags per day.
    hashtags_to_rank = (
        previous_day.join(top_hashtags, ["post_date", "hashtag"], "left_semi")
        .groupBy("post_date")
        .agg(F.collect_list(F.struct("standing", "hashtag")).alias("watched"))
    )
    previous_ranks = (
        skew_join(previous_day, hashtags_to_rank, ["post_date"])
        .withColumn("leader", F.explode("watched"))
        .filter(F.struct("standing", "hashtag") <= F.col("leader"))
        .groupBy("post_date", "leader.hashtag")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_hashtags.join(previous_ranks, ["post_date", "hashtag"], "left").select(
        "post_date", "rank", "hashtag", "post_count", "author_count", "previous_rank"
    )


def trending(
    landing: DataFrame, k: int = 10, prior_days: int = 3, min_authors: int = 3
) -> DataFrame:
    """Return each day's top ``k`` hashtags by growth in author count relative to the trailing average.

    Counting authors instead of posts prevents a single high-volume account from creating a trend.
    """
    trailing_window = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(-prior_days, -1)
    )
    candidates = (
        _daily_usage(landing)
        .withColumn("prior_count", or_zero(F.sum("author_count").over(trailing_window)))
        .withColumn(
            "score",
            prior_days
            * (F.col("author_count") + 1)
            / (F.col("prior_count") + prior_days),
        )
        .filter((F.col("author_count") >= min_authors) & (F.col("score") > 1))
    )
    ranked = top_k_per_group(
        candidates, ["post_date"], k, F.desc("score"), F.desc("author_count"), "hashtag"
    )
    return ranked.select(
        "post_date", "rank", "hashtag", "author_count", "prior_count", "score"
    )


def engagement(landing: DataFrame) -> DataFrame:
    """Return each hashtag's usage counts, first and last use, engagement totals and most liked post."""
    metrics = (
        or_zero(f"public_metrics_{name}_count").alias(f"{name}s")
        for name in ("like", "retweet", "impression")
    )
    return (
        post_hashtags(landing, "author_id", "created_at", *metrics)
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("post_count"),
            F.count_distinct("author_id").alias("author_count"),
            F.min("created_at").alias("first_used"),
            F.max("created_at").alias("last_used"),
            F.sum("likes").alias("like_sum"),
            F.sum("retweets").alias("retweet_sum"),
            F.sum("impressions").alias("impression_sum"),
            F.min(F.struct(descending("likes"), "id"))["id"].alias("top_tweet_id"),
        )
    )


def _hashtag_sets(landing: DataFrame) -> DataFrame:
    posts = latest_posts(landing, distinct_items("hashtags").alias("hashtags"))
    return materialize(posts.filter("size(hashtags) > 0").select("hashtags"))


def cooccurrence(landing: DataFrame, min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
    """Return hashtag pairs that co-occur in at least ``min_posts`` posts, with their Jaccard index and lift."""
    hashtag_sets = _hashtag_sets(landing)
    tagged_post_count = hashtag_sets.count()
    hashtag_counts = (
        hashtag_sets.select(F.explode("hashtags").alias("hashtag"))
        .groupBy("hashtag")
        .count()
    )
    frequent = hashtag_counts.filter(F.col("count") >= min_posts)
    return (
        find_frequent_pairs(hashtag_sets, "hashtags", min_posts)
        .toDF("hashtag_a", "hashtag_b", "pair_count")
        .transform(skew_join, frequent.toDF("hashtag_a", "count_a"), ["hashtag_a"])
        .transform(skew_join, frequent.toDF("hashtag_b", "count_b"), ["hashtag_b"])
        .selectExpr(
            "hashtag_a",
            "hashtag_b",
            "pair_count",
            "count_a",
            "count_b",
            "pair_count / (count_a + count_b - pair_count) AS jaccard",
            f"double(pair_count) * {tagged_post_count} / (double(count_a) * count_b) AS lift",
        )
    )


def communities(landing: DataFrame, min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
    """Detect topic communities in the graph of hashtags that co-occur in at least ``min_posts`` posts."""
    edges = find_frequent_pairs(_hashtag_sets(landing), "hashtags", min_posts)
    return modularity_communities(materialize(edges)).toDF(
        "hashtag", "community", "community_size", "strength"
    )
