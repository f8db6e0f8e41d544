"""Streaming counts by event time, updated whenever late data arrives.

Each job deduplicates a micro-batch against a state table and applies only the deltas to its stored counts. Both steps
are tagged with the batch ID and are idempotent, so results do not depend on batch boundaries or restarts.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions import utc
from feedmill.functions.columns import distinct_items
from feedmill.functions.posts import has_media
from feedmill.learning import sentiment
from feedmill.operators.joins import prefilter_lookup
from feedmill.operators.latest import get_latest_by_key, filter_newer_rows
from feedmill.operators.ranking import top_k_per_group
from feedmill.schemas import BIGINT, DATE, INT, STRING, STRING_ARRAY, TIMESTAMP, record
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import TableSpec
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

_ACTIVITY_COUNTS = ("row_count", "post_count", "author_count", "media_post_count")
HOURLY_ACTIVITY = build_daily_table_spec(
    "hourly_activity",
    *("window_start", "window_end"),
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    **dict.fromkeys(_ACTIVITY_COUNTS, BIGINT),
)
_SEEN_ACTIVITY = build_daily_table_spec(
    "seen_activity",
    window_start=TIMESTAMP,
    measure=STRING,
    member=STRING,
    amount=BIGINT,
    batch=BIGINT,
)

TRENDING_WINDOWS = build_daily_table_spec(
    "trending_windows",
    *("window_start", "rank"),
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    rank=INT,
    hashtag=STRING,
    post_count=BIGINT,
)
_WINDOW_COUNTS = build_daily_table_spec(
    "window_counts",
    *("window_start", "hashtag"),
    window_start=TIMESTAMP,
    hashtag=STRING,
    post_count=BIGINT,
)
_SEEN_HASHTAGS = build_daily_table_spec(
    "seen_hashtags",
    hashtag=STRING,
    id=STRING,
    hour=BIGINT,
    first_window=BIGINT,
    last_window=BIGINT,
    batch=BIGINT,
)

HASHTAG_SENTIMENT = build_daily_table_spec(
    "hashtag_sentiment",
    *("post_date", "hashtag"),
    post_date=DATE,
    hashtag=STRING,
    positive_count=BIGINT,
    neutral_count=BIGINT,
    negative_count=BIGINT,
)
# Not partitioned by day, because a later record can change a post's date.
_SCORED_POSTS = TableSpec(
    "live",
    "scored_posts",
    record(
        id=STRING,
        line_id=BIGINT,
        post_date=DATE,
        hashtags=STRING_ARRAY,
        predicted=STRING,
    ),
    key=("id",),
)


def start_hourly_activity(
    lake: Lake, landing: DataFrame, interval: TriggerInterval = LIVE_INTERVAL
) -> StreamingQuery:
    """Maintain exact counts of rows, posts, authors and posts with media per post hour in ``HOURLY_ACTIVITY``."""
    activity_table = lake.open(HOURLY_ACTIVITY)
    state_table = lake.open(_SEEN_ACTIVITY)
    hour_keys = [DAY_COLUMN, "window_start"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = state_table.partitions_of(batch_df)
        ids = batch_df.selectExpr(
            *hour_keys,
            "stack(3, 'post_count', id, 'author_count', author_id, 'media_post_count', if(has_media, id, NULL))"
            " AS (measure, member)",
            "1L AS amount",
        )
        # Rows without an arrival ID are counted together and deduplicated by batch ID.
        member = F.coalesce("arrival_id", F.lit(str(batch_id))).alias("member")
        row_counts = batch_df.groupBy(*hour_keys, member).agg(
            F.lit("row_count").alias("measure"), F.count("*").alias("amount")
        )
        members = ids.dropna().distinct().unionByName(row_counts)
        deltas = deduplicate_across_batches(
            state_table, members, ["window_start", "measure", "member"], days, batch_id
        ).select(
            *hour_keys,
            utc.add_seconds("window_start", utc.HOUR).alias("window_end"),
            *(
                F.expr(f"if(measure = '{name}', amount, 0) AS {name}")
                for name in _ACTIVITY_COUNTS
            ),
        )
        with Scratch(lake.spark, "activity") as scratch:
            activity_table.add(batch_id, deltas, scratch, days)
        compact_periodically(batch_id, days, state_table, activity_table)

    events = landing.select(
        to_day_partition("created_at"),
        utc.hour_start("created_at").alias("window_start"),
        "id",
        "author_id",
        has_media().alias("has_media"),
        (
            "arrival_id"
            if "arrival_id" in landing.columns
            else F.lit(None).cast("string").alias("arrival_id")
        ),
    )
    return for_each_batch(events, lake, HOURLY_ACTIVITY.name, interval, process_batch)


def _find_new_hashtag_uses(
    batch_df: DataFrame, state_df: DataFrame, hours: int
) -> DataFrame:
    """Return the batch's new hashtag uses, each with the range of sliding windows whose count it increments.

    A use normally counts in every window containing its hour. If the post also arrived with other timestamps, windows
    containing an earlier timestamp, or a later one that was already counted, are excluded to avoid double counting.
    """
    post_keys = ["hashtag", "id"]
    use_keys = ["hashtag", "id", "hour", DAY_COLUMN]
    known_uses = prefilter_lookup(state_df, batch_df, post_keys).select(
        *use_keys, F.lit(True).alias("is_known")
    )
    hour_window = Window.partitionBy(*post_keys).orderBy("hour")
    later_hours_window = (
        Window.partitionBy(*post_keys)
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_known_hour = F.min(F.when(F.col("is_known"), F.col("hour"))).over(
        later_hours_window
    )
    return (
        batch_df.select(*use_keys, F.lit(False).alias("is_known"))
        .union(known_uses)
        .groupBy(*use_keys)
        .agg(F.max("is_known").alias("is_known"))
        .withColumn(
            "first_window",
            F.greatest(F.col("hour") - hours, F.lag("hour").over(hour_window)) + 1,
        )
        .withColumn("last_window", F.least("hour", next_known_hour - hours))
        .filter("NOT is_known")
    )


def _count_posts_per_window(hashtag_uses: DataFrame) -> DataFrame:
    """Count posts per hashtag and window, pre-aggregating before the explode to limit fan-out."""
    return (
        hashtag_uses.filter("first_window <= last_window")
        .groupBy("hashtag", "first_window", "last_window")
        .count()
        .withColumn("window", F.explode(F.sequence("first_window", "last_window")))
        .groupBy(
            F.timestamp_seconds(F.col("window") * utc.HOUR).alias("window_start"),
            "hashtag",
        )
        .agg(F.sum("count").alias("post_count"))
    )


def start_trending_windows(
    lake: Lake,
    landing: DataFrame,
    interval: TriggerInterval = LIVE_INTERVAL,
    hours: int = 6,
    k: int = 5,
) -> StreamingQuery:
    """Maintain the top ``k`` hashtags by post count in ``TRENDING_WINDOWS``, over windows of ``hours`` sliding hourly.

    Counts never decrease, so only a window's previous top ``k`` and its newly updated hashtags need to be ranked.
    """
    trending_table, counts_table, state_table = map(
        lake.open, (TRENDING_WINDOWS, _WINDOW_COUNTS, _SEEN_HASHTAGS)
    )
    window_days = math.ceil(hours * utc.HOUR / utc.DAY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = state_table.partitions_of(batch_df)
        start_days = expand_day_partitions(days, before=window_days)
        lookup_days = expand_day_partitions(days, before=window_days, after=window_days)
        state_table.append(
            _find_new_hashtag_uses(
                batch_df, state_table.read(lookup_days), hours
            ).withColumn("batch", F.lit(batch_id))
        )
        deltas = _count_posts_per_window(
            state_table.read(days).filter(F.col("batch") == batch_id)
        ).select("*", to_day_partition("window_start"))
        with Scratch(lake.spark, "trending") as scratch:
            updated_counts = counts_table.add(batch_id, deltas, scratch, start_days)
            candidates = (
                updated_counts.unionByName(
                    trending_table.before(
                        batch_id, updated_counts, ["window_start"], start_days
                    ).select(updated_counts.columns)
                )
                .groupBy(DAY_COLUMN, "window_start", "hashtag")
                .agg(F.max("post_count").alias("post_count"))
                .withColumn(
                    "window_end", utc.add_seconds("window_start", hours * utc.HOUR)
                )
            )
            top_hashtags = top_k_per_group(
                candidates, ["window_start"], k, F.desc("post_count"), "hashtag"
            )
            trending_table.record(batch_id, top_hashtags, start_days)
        compact_periodically(
            batch_id, start_days, state_table, counts_table, trending_table
        )

    hashtag_uses = landing.select(
        F.explode(distinct_items("hashtags")).alias("hashtag"),
        "id",
        utc.period_number("created_at", utc.HOUR).alias("hour"),
        to_day_partition("created_at"),
    )
    return for_each_batch(
        hashtag_uses, lake, TRENDING_WINDOWS.name, interval, process_batch
    )


def start_hashtag_sentiment(
    lake: Lake, landing: DataFrame, interval: TriggerInterval = LIVE_INTERVAL
) -> StreamingQuery:
    """Score posts with the lake's saved model and maintain daily counts per hashtag in ``HASHTAG_SENTIMENT``.

    A post counts once per hashtag, using the text, hashtags and date of its latest record. Counts from superseded
    records are retracted.
    """
    model = sentiment.load(lake)
    daily_table = lake.open(HASHTAG_SENTIMENT)
    scored_table = lake.open(_SCORED_POSTS)

    def build_deltas(posts: DataFrame, sign: int) -> DataFrame:
        count_exprs = (
            f"if(predicted = '{label}', {sign}L, 0L) AS {label}_count"
            for label in sentiment.SENTIMENTS
        )
        return posts.selectExpr(
            "post_date",
            f"unix_date(post_date) AS {DAY_COLUMN}",
            "explode(hashtags) AS hashtag",
            *count_exprs,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_posts = get_latest_by_key(
            batch_df, ["id"], "line_id", "line_id", "post_date", "hashtags", "text"
        )
        with Scratch(lake.spark, "sentiment") as scratch:
            existing_posts = scratch.store(
                scored_table.before(batch_id, batch_df, ["id"])
            )
            upserts = scratch.store(
                sentiment.score(
                    model,
                    filter_newer_rows(latest_posts, existing_posts, "id", "line_id"),
                ).drop("text")
            )
            deltas = build_deltas(upserts, +1).union(
                build_deltas(existing_posts.join(upserts, "id", "left_semi"), -1)
            )
            days = daily_table.log.partitions_of(deltas)
            daily_table.add(batch_id, deltas, scratch, days)
            scored_table.record(batch_id, upserts)
        compact_periodically(batch_id, days, scored_table, daily_table)

    events = landing.withColumns(
        {"hashtags": distinct_items("hashtags"), "post_date": utc.date_of("created_at")}
    )
    events = events.select("id", "line_id", "text", "hashtags", "post_date")
    return for_each_batch(events, lake, HASHTAG_SENTIMENT.name, interval, process_batch)
