"""Upserts that replace existing rows with each tweet's latest record, unlike the regular append-only loads."""

from pyspark.sql import DataFrame

from feedmill.operators.latest import get_latest_by_key
from feedmill.schemas import HOUR_COLUMNS
from feedmill.sources.scratch import materialize
from feedmill.warehouse import layout
from feedmill.warehouse.dimensions import TWEET
from feedmill.warehouse.facts import tweet_engagement
from feedmill.warehouse.layout import Warehouse


def _get_latest_per_tweet(df: DataFrame) -> DataFrame:
    value_columns = [
        column for column in df.columns if column not in ("tweet_id", "line_id")
    ]
    return get_latest_by_key(df, ["tweet_id"], "line_id", *value_columns)


def merge_engagement(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Upsert exactly one engagement row per tweet in ``landing``, using its latest counters.

    Only the ID range partitions that contain an incoming tweet are read and written. Returns the ``tweet_id`` of each
    merged tweet and its ``action``, either ``updated`` or ``inserted``.
    """
    fact = warehouse[layout.FACT_TWEET_ENGAGEMENT]
    incoming_df = tweet_engagement(TWEET.rows(landing, "line_id"), "line_id")
    existing_df = fact.read(fact.partitions_of(incoming_df))
    existing_ids = existing_df.selectExpr("tweet_id", "'updated' AS action").distinct()
    changes_df = materialize(
        _get_latest_per_tweet(incoming_df)
        .join(existing_ids, "tweet_id", "left")
        .fillna({"action": "inserted"})
    )
    fact.rewrite(
        existing_df.join(changes_df, "tweet_id", "left_anti").unionByName(
            changes_df.drop("action")
        )
    )
    return changes_df.select("tweet_id", "action")


def merge_tweets(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Upsert exactly one row per tweet in ``landing`` into its hourly partition of the tweet dimension.

    Partitions without an incoming tweet are neither read nor written. Returns the upserted rows.
    """
    dimension = warehouse[layout.DIM_TWEET]
    latest_df = materialize(_get_latest_per_tweet(TWEET.rows(landing, "line_id")))
    existing_df = dimension.read(dimension.partitions_of(latest_df))
    dimension.rewrite(
        existing_df.join(
            latest_df, ["tweet_id", *HOUR_COLUMNS], "left_anti"
        ).unionByName(latest_df)
    )
    return latest_df
