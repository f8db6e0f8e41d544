"""Streaming jobs that maintain authors' current profiles and activity sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions import utc
from feedmill.functions.posts import FOLLOWERS, popularity_tier
from feedmill.operators.latest import get_latest_by_key, filter_newer_rows
from feedmill.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, record
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import TableSpec
from feedmill.streaming.daily_tables import (
    DAY_COLUMN,
    LIVE_INTERVAL,
    build_daily_table_spec,
    to_day_partition,
    deduplicate_across_batches,
)
from feedmill.streaming.runner import (
    TriggerInterval,
    for_each_batch,
    compact_periodically,
)

_PROFILE_SCHEMA = record(
    line_id=BIGINT,
    seen_at=TIMESTAMP,
    username=STRING,
    name=STRING,
    location=STRING,
    verified=BOOLEAN,
    followers_count=BIGINT,
    following_count=BIGINT,
    tweet_count=BIGINT,
    user_popularity=STRING,
)
PROFILE_SOURCES = {
    "seen_at": "received_at",
    **{name: f"user_{name}" for name in ("username", "name", "location", "verified")},
    **{
        name: f"user_public_metrics_{name}"
        for name in ("followers_count", "following_count", "tweet_count")
    },
}
CURRENT_PROFILES = TableSpec(
    "live",
    "current_profiles",
    record(record(user_id=STRING), _PROFILE_SCHEMA),
    key=("user_id",),
)

SESSION_GAP_SECONDS = 30 * utc.MINUTE

# Sessions are partitioned by the day on which they end.
AUTHOR_SESSIONS = build_daily_table_spec(
    "author_sessions",
    *("author_id", "session_start"),
    author_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    post_count=BIGINT,
)
_SESSION_POSTS = build_daily_table_spec(
    "session_posts", author_id=STRING, id=STRING, created_at=TIMESTAMP, batch=BIGINT
)


def start_current_profiles(
    lake: Lake, landing: DataFrame, interval: TriggerInterval = LIVE_INTERVAL
) -> StreamingQuery:
    """Upsert each user's profile into ``CURRENT_PROFILES``, keeping the highest line id regardless of batch order.

    Only profiles newer than the stored version are written, so a stale or duplicate batch writes nothing.
    """
    profiles = lake.open(CURRENT_PROFILES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_by_key(
            batch_df, ["user_id"], "line_id", *_PROFILE_SCHEMA.names
        )
        profiles.record(
            batch_id,
            filter_newer_rows(
                latest_df,
                profiles.before(batch_id, batch_df, ["user_id"]),
                "user_id",
                "line_id",
            ),
        )
        compact_periodically(batch_id, (), profiles)

    profile_updates_df = landing.filter("user_id IS NOT NULL").select(
        "user_id",
        "line_id",
        *(F.col(source).alias(name) for name, source in PROFILE_SOURCES.items()),
        popularity_tier(FOLLOWERS).alias("user_popularity"),
    )
    return for_each_batch(
        profile_updates_df, lake, CURRENT_PROFILES.name, interval, process_batch
    )


def merge_sessions(sessions_df: DataFrame, posts_df: DataFrame) -> DataFrame:
    """Extend, merge or create sessions from distinct posts that are not yet counted in ``sessions_df``.

    Posts in the same tumbling window of ``SESSION_GAP_SECONDS`` always share a session, so they are pre-aggregated.
    That leaves at most 48 rows to sort per author per day, regardless of post volume.
    """
    session_cols = ["author_id", "session_start", "session_end", "post_count"]
    windowed_df = posts_df.groupBy(
        "author_id", utc.period_number("created_at", SESSION_GAP_SECONDS)
    ).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count("*").alias("post_count"),
    )
    author_window = Window.partitionBy("author_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.select(*session_cols)
        .unionByName(windowed_df.select(*session_cols))
        .withColumn(
            "after_gap",
            F.col("session_start") > utc.add_seconds(previous_end, SESSION_GAP_SECONDS),
        )
        .withColumn("session", F.count_if("after_gap").over(author_window))
        .groupBy("author_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("post_count").alias("post_count"),
        )
        .select(*session_cols)
    )


def start_author_sessions(
    lake: Lake, landing: DataFrame, interval: TriggerInterval = LIVE_INTERVAL
) -> StreamingQuery:
    """Maintain each author's sessions in ``AUTHOR_SESSIONS``. A late post can extend a session or merge two.

    Only the sessions of the batch's authors are merged with its new posts, and only changed sessions are written.
    """
    sessions = lake.open(AUTHOR_SESSIONS)
    seen_posts = lake.open(_SESSION_POSTS)
    post_key = ["author_id", "id", "created_at"]
    session_key = [*AUTHOR_SESSIONS.key, DAY_COLUMN]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = seen_posts.partitions_of(batch_df)
        # Session length is unbounded, so a session ending on any later day may contain a post from this batch.
        candidate_days = {
            *days,
            *((day,) for (day,) in sessions.log.files() if (day + 1,) >= min(days)),
        }
        new_posts_df = deduplicate_across_batches(
            seen_posts, batch_df.distinct(), post_key, days, batch_id
        )
        with Scratch(lake.spark, "sessions") as scratch:
            existing_df = scratch.store(
                sessions.before(batch_id, new_posts_df, ["author_id"], candidate_days)
            )
            merged_df = scratch.store(
                merge_sessions(existing_df, new_posts_df).select(
                    "*", to_day_partition("session_end")
                )
            )
            changed_df = merged_df.join(
                existing_df, [*session_key, "post_count"], "left_anti"
            ).withColumn("removed", F.lit(False))
            superseded_df = existing_df.join(
                merged_df, session_key, "left_anti"
            ).withColumn("removed", F.lit(True))
            sessions.record(
                batch_id, changed_df.unionByName(superseded_df), candidate_days
            )
        compact_periodically(batch_id, days, seen_posts, sessions)

    posts_df = landing.filter("author_id IS NOT NULL").select(
        *post_key, to_day_partition("created_at")
    )
    return for_each_batch(posts_df, lake, AUTHOR_SESSIONS.name, interval, process_batch)
