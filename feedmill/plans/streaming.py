"""Streaming jobs that replay a dataset in several micro-batches, restarting the query partway through."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.posts import FOLLOWERS
from feedmill.ingest import pages
from feedmill.ingest.landing import LANDING, RAW_LINES, LandingWriter
from feedmill.learning import sentiment
from feedmill.plans.inputs import (
    EXPORTED_TABLES,
    feed_lines,
    ids_before_and_after,
    landing_posts,
    search_pages,
    sentiment_labels,
    create_sandbox_warehouse,
)
from feedmill.plans.learning import HOLDOUT_START
from feedmill.schemas import HOUR_COLUMNS
from feedmill.sources.lake import Lake
from feedmill.sources.line_files import read_line_files
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import TableSpec
from feedmill.streaming import authors, dashboard, intake, posts, refresh, windows
from feedmill.streaming.replay import ReplaySource, StartStream, replay
from feedmill.streaming.runner import AVAILABLE_NOW, run
from feedmill.warehouse.dashboard import read_published_results
from feedmill.warehouse.layout import FACT_TWEET_ENGAGEMENT, Warehouse

SECOND_CYCLE_START = datetime(2024, 1, 11, tzinfo=UTC)
SECOND_REFRESH_START = datetime(2024, 1, 13, tzinfo=UTC)


def _replay_to_live_table(
    lake: Lake, data_dir: str, start: StartStream, output: TableSpec, *columns: str
) -> DataFrame:
    """Replay the given landing ``columns`` through a streaming job and return its output table."""
    replay(
        lake,
        landing_posts(lake.spark, data_dir).select("line_id", *columns),
        "line_id",
        start,
    )
    return lake.table(output).read().drop(*output.partition_by)


def stream_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each feed line into the raw table exactly once, unmodified, and return the table."""
    lake = Lake.sandbox(spark)
    replay(lake, feed_lines(spark, data_dir), "line_id", intake.start_raw_lines)
    return lake.table(RAW_LINES).read_registered()


def stream_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the landing and quarantine tables and return the main landing columns."""
    lake = Lake.sandbox(spark)
    replay(lake, feed_lines(spark, data_dir), "line_id", intake.start_landing)
    landing_df = lake.table(LANDING).read()
    return landing_df.selectExpr(
        "line_id",
        "id",
        "batch_id",
        "author_id",
        "created_at",
        "text",
        "user_username AS username",
        "public_metrics_like_count AS like_count",
        "size(attachments_media_keys) AS media_count",
        "size(entities_mentions) AS mention_count",
        *HOUR_COLUMNS,
    )


def stream_pages_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream search responses directly into the landing table and return its main columns."""
    lake = Lake.sandbox(spark)
    replay(lake, search_pages(spark, data_dir), "page_id", intake.start_page_landing)
    landing_df = pages.with_origin(lake, lake.table(LANDING).read())
    return landing_df.selectExpr(
        "page_id",
        "position",
        "id",
        "created_at",
        "text",
        "user_id",
        f"{FOLLOWERS} AS followers_count",
        "media_type",
        "place_country",
        *HOUR_COLUMNS,
    )


def stream_collected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write search responses to JSON Lines files, stream them into the landing table and return its main columns."""
    lake = Lake.sandbox(spark)
    lines_dir = lake.root / "lines"
    pages.collect_to_lines(lake, search_pages(spark, data_dir), lines_dir.path)
    reader = spark.readStream.option(
        "maxFilesPerTrigger", math.ceil(len(lines_dir.glob("part-*")) / 2)
    )
    run(
        intake.start_landing(
            lake, read_line_files(reader, lines_dir.path), AVAILABLE_NOW
        )
    )
    landing_df = lake.table(LANDING).read()
    return landing_df.selectExpr(
        "id",
        "batch_id",
        "created_at",
        "text",
        "array_join(hashtags, ',') AS hashtags",
        "user_username AS username",
        "media_type",
        "place_country",
        *HOUR_COLUMNS,
    )


def stream_refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse on each landing micro-batch and report ID and row counts per dimension and hour."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *EXPORTED_TABLES)
    replay(
        warehouse.lake, landing_posts(spark, data_dir), "line_id", refresh.start_refresh
    )
    return (
        ids_before_and_after(warehouse, data_dir)
        .groupBy("dimension", *HOUR_COLUMNS, "id")
        .agg(F.count_if("after").alias("rows"), F.bool_and("after").alias("is_new"))
        .filter("rows > 0")
        .groupBy("dimension", *HOUR_COLUMNS)
        .agg(
            F.count("id").alias("id_count"),
            F.expr("count(id) FILTER (WHERE is_new) AS new_id_count"),
            F.sum("rows").alias("row_count"),
        )
    )


def ingest_refresh_cycles(
    spark: SparkSession, data_dir: str, second_start: datetime = SECOND_CYCLE_START
) -> DataFrame:
    """Ingest and load the feed in two cycles and return the engagement fact with each tweet's load cycle."""
    lake = Lake.sandbox(spark)
    cycle = F.when(F.col("received_at") < second_start, 1).otherwise(2)
    with Scratch(spark, "cycles") as scratch:
        source = ReplaySource(
            scratch, feed_lines(spark, data_dir).withColumn("cycle", cycle), "cycle"
        )
        refresh.run_cycles(lake, source.stream, schedule=map(source.release, (1, 2)))
    cycles_df = (
        lake.table(LANDING)
        .read()
        .groupBy(F.col("id").alias("tweet_id"))
        .agg(F.min(cycle).alias("cycle"))
    )
    return cycles_df.join(lake.open(FACT_TWEET_ENGAGEMENT).read(), "tweet_id")


def stream_pages_to_dashboard(
    spark: SparkSession, data_dir: str, second_start: datetime = SECOND_REFRESH_START
) -> DataFrame:
    """Seed the landing table, stream in search responses over two refresh cycles and return the final dashboard."""
    lake = Lake.sandbox(spark)
    LandingWriter(lake, checking=False).land(landing_posts(spark, data_dir))
    cycle = F.when(F.col("fetched_at") < second_start, 1).otherwise(2)
    with Scratch(spark, "cycles") as scratch:
        source = ReplaySource(
            scratch, search_pages(spark, data_dir).withColumn("cycle", cycle), "cycle"
        )
        refresh.run_cycles(
            lake, source.stream, map(source.release, (1, 2)), intake.start_page_landing
        )
    return read_published_results(Warehouse(lake))


def stream_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts, keeping the first delivery regardless of how late duplicates arrive."""
    columns = ("id", "created_at", "author_id", "public_metrics_like_count")
    return _replay_to_live_table(
        Lake.sandbox(spark),
        data_dir,
        posts.start_distinct_posts,
        posts.DISTINCT_POSTS,
        *columns,
    )


def stream_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join replies to their parent posts and compute the reply latency in seconds."""
    columns = ("id", "created_at", "referenced_tweets")
    return _replay_to_live_table(
        Lake.sandbox(spark),
        data_dir,
        posts.start_reply_latency,
        posts.REPLY_LATENCIES,
        *columns,
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery, post and author counts per event-time hour, including late data."""
    columns = ("id", "created_at", "author_id", "attachments_media_keys")
    return _replay_to_live_table(
        Lake.sandbox(spark),
        data_dir,
        windows.start_hourly_activity,
        windows.HOURLY_ACTIVITY,
        *columns,
    )


def stream_trending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags in each six-hour sliding window."""
    lake = Lake.sandbox(spark)
    columns = ("id", "created_at", "hashtags")
    return _replay_to_live_table(
        lake,
        data_dir,
        windows.start_trending_windows,
        windows.TRENDING_WINDOWS,
        *columns,
    )


def stream_hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentiment model, score the stream and return daily counts per hashtag and sentiment."""
    lake = Lake.sandbox(spark)
    columns = ("id", "created_at", "hashtags", "text")
    labels_df = sentiment_labels(spark, data_dir)
    sentiment.train_and_save(
        lake,
        sentiment.labelled_posts(
            landing_posts(spark, data_dir), labels_df, HOLDOUT_START
        ),
    )
    return _replay_to_live_table(
        lake,
        data_dir,
        windows.start_hashtag_sentiment,
        windows.HASHTAG_SENTIMENT,
        *columns,
    )


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five dashboard results directly from the stream, ignoring duplicate deliveries."""
    columns = (
        "id",
        "created_at",
        "hashtags",
        "user_id",
        "user_username",
        FOLLOWERS,
        "media_media_key",
        "media_type",
    )
    lake = Lake.sandbox(spark)
    return _replay_to_live_table(
        lake,
        data_dir,
        dashboard.start_live_dashboard,
        dashboard.LIVE_DASHBOARD,
        *columns,
    )


def stream_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return each author's latest profile and popularity tier."""
    lake = Lake.sandbox(spark)
    columns = ("user_id", *authors.PROFILE_SOURCES.values())
    return _replay_to_live_table(
        lake,
        data_dir,
        authors.start_current_profiles,
        authors.CURRENT_PROFILES,
        *columns,
    )


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts, starting a new session after more than 30 minutes of inactivity."""
    lake = Lake.sandbox(spark)
    columns = ("id", "created_at", "author_id")
    return _replay_to_live_table(
        lake, data_dir, authors.start_author_sessions, authors.AUTHOR_SESSIONS, *columns
    )
