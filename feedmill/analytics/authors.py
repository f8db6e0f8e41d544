"""Author activity and follower growth reports.

Windows run over one row per user and day or hour, so the date range bounds partition size even for the most active
account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions import utc
from feedmill.functions.columns import descending, distinct_items
from feedmill.functions.posts import (
    FOLLOWERS,
    REPLY,
    RETWEET,
    engagement,
    has_link,
    has_media,
    popularity_tier,
)
from feedmill.ingest.deliveries import latest_posts
from feedmill.schemas import HOUR_COLUMNS


def scorecard(landing: DataFrame) -> DataFrame:
    """Return each author's latest known profile, post counts by type, total engagement and most used hashtag."""
    posts = latest_posts(
        landing,
        "author_id",
        "user_username",
        FOLLOWERS,
        F.when(F.isnotnull("user_id"), F.col("line_id")).alias("profile_line"),
        utc.date_of("created_at").alias("post_date"),
        has_link(REPLY).alias("is_reply"),
        has_link(RETWEET).alias("is_retweet"),
        has_media().alias("has_media"),
        engagement().alias("engagement"),
        distinct_items("hashtags").alias("hashtags"),
    ).filter("author_id IS NOT NULL")
    author_stats = posts.groupBy("author_id").agg(
        F.max_by("user_username", "profile_line").alias("username"),
        F.max_by(FOLLOWERS, "profile_line").alias("followers_count"),
        F.count("*").alias("post_count"),
        F.count_distinct("post_date").alias("active_days"),
        F.count_if("is_reply").alias("reply_posts"),
        F.count_if("is_retweet").alias("retweet_posts"),
        F.count_if("has_media").alias("media_posts"),
        F.sum("engagement").alias("engagement_sum"),
    )
    top_hashtags = (
        posts.select("author_id", F.explode("hashtags").alias("hashtag"))
        .groupBy("author_id", "hashtag")
        .count()
        .groupBy("author_id")
        .agg(
            F.min(F.struct(descending("count"), "hashtag"))["hashtag"].alias(
                "top_hashtag"
            )
        )
    )
    return author_stats.join(top_hashtags, "author_id", "left")


def follower_growth(landing: DataFrame) -> DataFrame:
    """Return each user's latest follower count per observed day, and the change since the previous observed day."""
    observations = landing.filter(f"user_id IS NOT NULL AND {FOLLOWERS} IS NOT NULL")
    user_window = Window.partitionBy("user_id").orderBy("seen_date")
    return (
        observations.groupBy("user_id", utc.date_of("received_at").alias("seen_date"))
        .agg(F.max_by(FOLLOWERS, "line_id").alias("followers_count"))
        .withColumns(
            {
                "previous_date": F.lag("seen_date").over(user_window),
                "change": F.col("followers_count")
                - F.lag("followers_count").over(user_window),
            }
        )
        .withColumn(
            "change_per_day", F.col("change") / F.datediff("seen_date", "previous_date")
        )
    )


def tier_transitions(users: DataFrame) -> DataFrame:
    """Count popularity tier transitions between each user's successive hourly snapshots in the user dimension."""
    user_window = Window.partitionBy("user_id").orderBy(*HOUR_COLUMNS)
    return (
        users.filter("user_id IS NOT NULL AND followers_count IS NOT NULL")
        .groupBy("user_id", *HOUR_COLUMNS)
        .agg(popularity_tier(F.max("followers_count")).alias("to_tier"))
        .withColumn("from_tier", F.lag("to_tier").over(user_window))
        .filter("from_tier IS NOT NULL")
        .groupBy("from_tier", "to_tier")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
