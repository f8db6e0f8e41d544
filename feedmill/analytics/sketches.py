"""Approximate aggregates from mergeable, bounded-size sketches, for when exact results would need a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedmill.functions import utc
from feedmill.functions.posts import FOLLOWERS, popularity_tier
from feedmill.ingest.deliveries import latest_posts
from feedmill.schemas import BIGINT, DATE, INT, record
from feedmill.sources.lake import Lake
from feedmill.sources.tables import TableSpec

# HyperLogLog sketches with 2^14 registers: at most 16 kB each, with a standard error of 0.8%.
HLL_PRECISION = 14

# KLL sketches store the original 64-bit values. At this size their rank error stays below 0.1%.
KLL_SIZE = 4000
QUANTILE_METRICS = ("like_count", "retweet_count", "impression_count")

DAILY_AUTHOR_SKETCHES = TableSpec(
    "reports",
    "daily_author_sketches",
    record(post_date=DATE, authors=BinaryType(), row_count=BIGINT, epoch_day=INT),
    partition_by=("epoch_day",),
)


def _occurrences(landing: DataFrame) -> DataFrame:
    return landing.withColumn("hashtag", F.explode("hashtags")).filter(
        "hashtag IS NOT NULL"
    )


def hashtag_reach(landing: DataFrame) -> DataFrame:
    """Return each hashtag's approximate distinct author and post counts, and when it was last used."""
    return (
        _occurrences(landing)
        .groupBy("hashtag")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("author_id", HLL_PRECISION)).alias(
                "approx_authors"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg("id", HLL_PRECISION)).alias(
                "approx_posts"
            ),
            F.max("created_at").alias("last_used"),
        )
    )


def frequent_hashtags(
    landing: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every hashtag with a relative frequency of at least ``support``, and none below ``support - error``.

    Builds a frequent-items sketch in one pass. With ``m`` counters its estimates are off by at most ``3.5 / m`` of the
    total, so the sketch is sized for under ``error / 2`` and the threshold is the midpoint of the tolerance interval.
    """
    threshold = support - error / 2
    top_k = F.expr(
        f"approx_top_k(hashtag, {math.ceil(1 / (support - error))}, {math.ceil(8 / error)})"
    )
    return (
        _occurrences(landing)
        .agg(top_k.alias("frequent"), F.count("*").alias("total_count"))
        .select(F.inline("frequent").alias("hashtag", "approx_count"), "total_count")
        .filter(F.col("approx_count") >= threshold * F.col("total_count"))
    )


def engagement_quantiles(
    landing: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of likes, retweets and impressions per popularity tier, over deduplicated posts."""
    metrics = (
        F.col(f"public_metrics_{metric}").alias(metric) for metric in QUANTILE_METRICS
    )
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.arrays_zip(
        F.lit(list(percentiles)),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(fractions)),
    )
    return (
        latest_posts(landing, popularity_tier(FOLLOWERS).alias("tier"), *metrics)
        .unpivot("tier", list(QUANTILE_METRICS), "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy("tier", "metric")
        .agg(
            F.kll_sketch_agg_bigint("value", KLL_SIZE).alias("sketch"),
            F.count("*").alias("value_count"),
        )
        .select(
            "tier",
            "metric",
            F.inline(estimates).alias("percentile", "approx_value"),
            "value_count",
        )
    )


def daily_author_sketches(landing: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of author ids per day."""
    return (
        landing.filter("author_id IS NOT NULL")
        .groupBy(utc.date_of("created_at").alias("post_date"))
        .agg(
            F.hll_sketch_agg("author_id", HLL_PRECISION).alias("authors"),
            F.count("*").alias("row_count"),
        )
    )


def update_author_sketches(lake: Lake, landing: DataFrame) -> DataFrame:
    """Overwrite the sketch partitions for the days in ``landing`` and return all sketches. Days must be complete."""
    table = lake.open(DAILY_AUTHOR_SKETCHES)
    table.replace_partitions(
        daily_author_sketches(landing).withColumn("epoch_day", F.unix_date("post_date"))
    )
    return table.read()


def rolling_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct authors.

    The input has one row per day, so the unpartitioned windows stay small.
    """
    date_window = Window.orderBy(F.unix_date("post_date"))
    merged_sketch = F.hll_union_agg("authors")
    return sketches.select(
        "post_date",
        F.hll_sketch_estimate("authors").alias("daily_authors"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-6, 0))
        ).alias("weekly_authors"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias("total_authors"),
        "row_count",
    )
