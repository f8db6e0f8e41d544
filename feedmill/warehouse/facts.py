"""The four fact tables. They are built from the stored dimensions, so a rerun recovers from an interrupted load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions.columns import size_or_zero, or_empty
from feedmill.operators.execution import run_concurrently
from feedmill.operators.joins import skew_join
from feedmill.sources.tables import Table
from feedmill.warehouse import layout
from feedmill.warehouse.layout import StarDimensions, Warehouse
from feedmill.warehouse.totals import compute_totals


def tweet_engagement(tweets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each tweet row's engagement counters, hashtag count and media count, followed by ``extra_columns``."""
    array_sizes = {
        "hashtags_count": size_or_zero("hashtags_list"),
        "media_count": size_or_zero("media_ids"),
    }
    tweets_with_counts = tweets.withColumns(
        {name: size.cast("bigint") for name, size in array_sizes.items()}
    )
    return tweets_with_counts.select(
        *schemas.FACT_TWEET_ENGAGEMENT.names, *extra_columns
    )


def get_new_tweet_engagement(fact_table: Table, tweets: DataFrame) -> DataFrame:
    """Return distinct engagement rows for tweets not yet in the fact table. Existing tweets are never updated."""
    return fact_table.missing_versions(tweet_engagement(tweets), ["tweet_id"])


def get_new_user_activity(fact_table: Table, users: DataFrame) -> DataFrame:
    """Return each distinct set of profile counters for users not yet in the fact table."""
    counters = users.filter("user_id IS NOT NULL").select(
        *schemas.FACT_USER_ACTIVITY.names
    )
    return fact_table.missing(counters.distinct(), ["user_id"])


def build_user_tweets(
    tweets: DataFrame, users: DataFrame, media: DataFrame
) -> DataFrame:
    """Return each tweet with its author (null if unmatched), hashtag count and count of distinct matched media IDs.

    Both lookups are deduplicated by ID, so multiple snapshots of an author or media item cause no join fan-out.
    """
    tweet_columns = [
        "tweet_id",
        "author_id",
        or_empty("hashtags_list").alias("hashtags"),
    ]
    attachments = tweets.select(
        *tweet_columns, F.explode("media_ids").alias("media_id")
    )
    matched_attachments = skew_join(
        attachments, media.select("media_id").distinct(), ["media_id"]
    )
    return (
        tweets.select(*tweet_columns)
        .unionByName(matched_attachments, allowMissingColumns=True)
        .transform(
            skew_join,
            users.select("user_id").distinct(),
            {"author_id": "user_id"},
            "left",
        )
        .groupBy("tweet_id", "user_id", "hashtags")
        .agg(F.count_distinct("media_id").alias("num_media"))
        .select(
            "tweet_id",
            "user_id",
            size_or_zero("hashtags").cast("bigint").alias("num_hashtags"),
            "num_media",
        )
    )


def append_facts(warehouse: Warehouse, star: StarDimensions) -> None:
    """Append the new tweets and users in ``star`` to the engagement and activity fact tables."""
    engagement_table = warehouse[layout.FACT_TWEET_ENGAGEMENT]
    activity_table = warehouse[layout.FACT_USER_ACTIVITY]
    run_concurrently(
        warehouse.spark,
        lambda: engagement_table.append(
            get_new_tweet_engagement(engagement_table, star.tweets), clustered=True
        ),
        lambda: activity_table.append(
            get_new_user_activity(activity_table, star.users)
        ),
    )


def replace_facts(warehouse: Warehouse, star: StarDimensions) -> None:
    """Overwrite the user-tweet and totals fact tables.

    Requires the full dimensions, because a new row can change the join result for any existing row.
    """
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[layout.FACT_USER_TWEETS].replace(
            build_user_tweets(star.tweets, star.users, star.media)
        ),
        lambda: warehouse[layout.FACT_TOTALS].replace(compute_totals(star)),
    )


def append_totals_history(
    warehouse: Warehouse, current_totals: DataFrame, refreshed_at: datetime
) -> None:
    """Append ``current_totals`` to the history table, unless a row for ``refreshed_at`` already exists."""
    history_table = warehouse[layout.TOTALS_HISTORY]
    if history_table.read().filter(F.col("refreshed_at") == refreshed_at).isEmpty():
        history_table.append(
            current_totals.withColumn("refreshed_at", F.lit(refreshed_at))
        )
