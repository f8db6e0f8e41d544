"""Streaming jobs that deduplicate posts and join replies to their parent posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions import utc
from feedmill.functions.columns import descending
from feedmill.functions.posts import REPLY, linked_ids
from feedmill.operators.execution import run_concurrently
from feedmill.operators.joins import prefilter_lookup, skew_join
from feedmill.operators.latest import get_latest_by_key
from feedmill.schemas import BIGINT, STRING, TIMESTAMP
from feedmill.sources.lake import Lake
from feedmill.streaming.daily_tables import (
    DAY_COLUMN,
    LIVE_INTERVAL,
    build_daily_table_spec,
    to_day_partition,
    deduplicate_across_batches,
    expand_day_partitions,
)
from feedmill.streaming.runner import (
    TriggerInterval,
    for_each_batch,
    compact_periodically,
)

DISTINCT_POSTS = build_daily_table_spec(
    "distinct_posts",
    id=STRING,
    created_at=TIMESTAMP,
    line_id=BIGINT,
    author_id=STRING,
    like_count=BIGINT,
)

REPLY_LATENCIES = build_daily_table_spec(
    "reply_latencies",
    reply_id=STRING,
    parent_id=STRING,
    reply_at=TIMESTAMP,
    parent_at=TIMESTAMP,
    latency_seconds=BIGINT,
)
_SEEN_PARENTS = build_daily_table_spec(
    "seen_parents", parent_id=STRING, parent_at=TIMESTAMP, batch=BIGINT
)
_SEEN_REPLIES = build_daily_table_spec(
    "seen_replies", reply_id=STRING, parent_id=STRING, reply_at=TIMESTAMP, batch=BIGINT
)


def start_distinct_posts(
    lake: Lake, landing: DataFrame, interval: TriggerInterval = LIVE_INTERVAL
) -> StreamingQuery:
    """Append the first delivery of each post to ``DISTINCT_POSTS``, which also serves as the deduplication state."""
    table = lake.open(DISTINCT_POSTS)
    key_cols = ["id", "created_at"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = get_latest_by_key(
            batch_df,
            [*key_cols, DAY_COLUMN],
            descending("line_id"),
            "line_id",
            "author_id",
            "like_count",
        )
        days = table.partitions_of(batch_df)
        table.append_missing(earliest_df, key_cols, days)
        compact_periodically(batch_id, days, table)

    like_count = F.col("public_metrics_like_count").alias("like_count")
    posts_df = landing.select(
        *key_cols, "line_id", "author_id", like_count, to_day_partition("created_at")
    )
    return for_each_batch(posts_df, lake, DISTINCT_POSTS.name, interval, process_batch)


def start_reply_latency(
    lake: Lake, landing: DataFrame, interval: TriggerInterval = LIVE_INTERVAL
) -> StreamingQuery:
    """Append each reply posted within a day of its parent to ``REPLY_LATENCIES``, regardless of arrival order.

    Only a batch's new posts and replies are joined, against stored rows with the same parent id.
    """
    latencies, seen_parents, seen_replies = map(
        lake.open, (REPLY_LATENCIES, _SEEN_PARENTS, _SEEN_REPLIES)
    )
    parent_key = ["parent_id", "parent_at"]
    reply_key = ["reply_id", "parent_id", "reply_at"]

    def join_to_parents(replies_df: DataFrame, parents_df: DataFrame) -> DataFrame:
        within_a_day = F.col("reply_at").between(
            F.col("parent_at"), utc.add_seconds("parent_at", utc.DAY)
        )
        return skew_join(replies_df, parents_df.drop(DAY_COLUMN), ["parent_id"]).filter(
            within_a_day
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = latencies.partitions_of(batch_df)
        parents_df = batch_df.selectExpr(
            "id AS parent_id", "created_at AS parent_at", DAY_COLUMN
        ).distinct()
        replies_df = batch_df.selectExpr(
            "id AS reply_id",
            "explode(answers) AS parent_id",
            "created_at AS reply_at",
            DAY_COLUMN,
        )
        replies_df = replies_df.filter("reply_id != parent_id").distinct()
        parents_df, replies_df = run_concurrently(
            lake.spark,
            lambda: deduplicate_across_batches(
                seen_parents, parents_df, parent_key, days, batch_id
            ),
            lambda: deduplicate_across_batches(
                seen_replies, replies_df, reply_key, days, batch_id
            ),
        )
        stored_parents_df = prefilter_lookup(
            seen_parents.read(expand_day_partitions(days, before=1)).drop("batch"),
            replies_df,
            ["parent_id"],
        )
        stored_replies_df = prefilter_lookup(
            seen_replies.read(expand_day_partitions(days, after=1)).drop("batch"),
            parents_df,
            ["parent_id"],
        )
        matched_df = join_to_parents(replies_df, stored_parents_df).unionByName(
            join_to_parents(stored_replies_df, parents_df)
        )
        latency_df = matched_df.distinct().withColumn(
            "latency_seconds", utc.seconds_between("parent_at", "reply_at")
        )
        latencies.append_missing(
            latency_df, [*reply_key, "parent_at"], expand_day_partitions(days, after=1)
        )
        compact_periodically(batch_id, days, latencies, seen_parents, seen_replies)

    posts_df = landing.select(
        "id",
        "created_at",
        linked_ids(REPLY).alias("answers"),
        to_day_partition("created_at"),
    )
    return for_each_batch(posts_df, lake, REPLY_LATENCIES.name, interval, process_batch)
