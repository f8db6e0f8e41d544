"""Searching, collecting and landing posts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions import utc
from feedmill.functions.columns import size_or_zero
from feedmill.ingest import compaction, landing, lines, pages, search
from feedmill.operators.execution import repartition_if_small
from feedmill.operators.reshape import stringify_arrays, union_by_name
from feedmill.plans.inputs import (
    feed_lines,
    seed_landing_table,
    landing_posts,
    post_archive,
    search_pages,
)
from feedmill.schemas import HOUR_COLUMNS
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import materialize

SEARCH_AS_OF = datetime(2024, 1, 10, tzinfo=UTC)
WINDOW_START = datetime(2023, 12, 31, 18, 30, tzinfo=UTC)
WINDOW_END = datetime(2024, 1, 4, 6, 15, tzinfo=UTC)
FIRST_RUN_PERIOD = (
    datetime(2024, 1, 10, 18, 30, tzinfo=UTC),
    datetime(2024, 1, 11, 6, 15, tzinfo=UTC),
)


def search_keyword_feeds(
    spark: SparkSession, data_dir: str, as_of: datetime = SEARCH_AS_OF
) -> DataFrame:
    """Return English posts with a hashtag from the six days before ``as_of``, one row per matching tracked keyword."""
    return search.keyword_feeds(post_archive(spark, data_dir), as_of)


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of tracked keywords, count the archived posts that match both and would be fetched twice."""
    return search.keyword_overlap(repartition_if_small(post_archive(spark, data_dir)))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every hashtag from the text of the archived posts, in order of appearance."""
    return search.hashtag_occurrences(post_archive(spark, data_dir))


def collect_enriched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posts from the stored responses as enriched JSON lines, and read the main fields back."""
    lake = Lake.sandbox(spark)
    output_path = (lake.root / "lines").path
    pages.collect_to_lines(lake, search_pages(spark, data_dir), output_path)
    return spark.read.json(output_path, schema=pages.COLLECTED_LINE).selectExpr(
        "page_id",
        "position",
        "batch_id",
        "id",
        "author_id",
        "created_at",
        "text",
        "array_join(hashtags, ',') AS hashtags",
        "`user`.username",
        "`user`.public_metrics.followers_count",
        "media.media_key",
        "media.type AS media_type",
        "place.id AS place_id",
        "place.full_name AS place_full_name",
    )


def land_feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the landing table with the feed's valid lines and return it with arrays as comma-separated strings."""
    lake = Lake.sandbox(spark)
    landing.land_snapshot(lake, feed_lines(spark, data_dir))
    return stringify_arrays(lake.table(landing.LANDING).read_registered())


def land_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed batches above the high-water mark to the landing table, and summarize each new batch."""
    lake = Lake.sandbox(spark)
    table = seed_landing_table(lake, data_dir)
    high_water_mark = landing.land_new_batches(lake, feed_lines(spark, data_dir))
    return (
        table.read()
        .filter(F.col("batch_id") > high_water_mark)
        .groupBy("batch_id")
        .agg(
            F.lit(high_water_mark).alias("old_mark"),
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("post_count"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def land_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw table for ``FIRST_RUN_PERIOD``, then in full; return each line with its outcome and run number."""
    lake = Lake.sandbox(spark)
    raw_table = lake.open(landing.RAW_LINES)
    raw_table.append(feed_lines(spark, data_dir))

    def read_outcomes() -> DataFrame:
        tables = {"landed": landing.LANDING, "quarantined": landing.QUARANTINE}
        return union_by_name(
            lake.table(tables[name]).read().withColumn("outcome", F.lit(name))
            for name in tables
        )

    landing.land_raw_lines(lake, raw_table, *FIRST_RUN_PERIOD)
    first_run = materialize(read_outcomes().select("line_id", F.lit(1).alias("run")))
    landing.land_raw_lines(lake, raw_table)
    like_count = F.col("public_metrics_like_count").alias("like_count")
    outcomes = read_outcomes().join(first_run, "line_id", "left").fillna({"run": 2})
    return outcomes.select(
        "line_id",
        "received_at",
        "run",
        "outcome",
        "id",
        "created_at",
        "text",
        like_count,
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid lines to the quarantine table and return its contents."""
    lake = Lake.sandbox(spark)
    landing.quarantine(lake, lines.parse_lines(feed_lines(spark, data_dir)))
    return lake.table(landing.QUARANTINE).read()


def parse_post_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract replies, retweets, quotes and mentions from the feed's valid lines into one flat table."""
    return lines.post_links(
        lines.accepted_lines(lines.parse_lines(feed_lines(spark, data_dir)))
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union landed and archived posts into one flat table, with nulls for columns missing from the archive."""
    return lines.with_archive(
        landing_posts(spark, data_dir), post_archive(spark, data_dir)
    ).select(
        "source",
        "id",
        "line_id",
        "batch_id",
        "author_id",
        "created_at",
        "lang",
        "public_metrics_like_count",
        "geo_place_id",
        "user_username",
        "media_type",
        size_or_zero("attachments_media_keys").alias("media_count"),
    )


def scan_landing_window(
    spark: SparkSession,
    data_dir: str,
    start: datetime = WINDOW_START,
    end: datetime = WINDOW_END,
) -> DataFrame:
    """Read the posts in a time window from the landing table, including their hourly partition columns."""
    posts = landing.posts_between(
        seed_landing_table(Lake.sandbox(spark), data_dir).read(), start, end
    )
    return posts.select(
        "line_id", "id", "author_id", "created_at", "text", *HOUR_COLUMNS
    )


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append posts one arrival day at a time, compact the table, and report row and file counts per hourly partition."""
    table = Lake.sandbox(spark).open(landing.LANDING)
    posts = landing.with_post_hour(landing_posts(spark, data_dir))
    arrival_days = posts.select(utc.period_number("received_at", utc.DAY)).distinct()
    for (day,) in sorted(arrival_days.collect()):
        start, end = (
            F.timestamp_seconds(F.lit(bound * utc.DAY)) for bound in (day, day + 1)
        )
        table.append(
            posts.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
        )
    return compaction.compact(table)
