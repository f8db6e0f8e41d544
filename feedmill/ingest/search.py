"""Keyword search over an archive of raw posts. Each job scans the posts once and does not shuffle them."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions import text, utc

# Default keywords to build feeds for.
TRACKED_KEYWORDS = ("Technology", "Sport", "Fun", "Education", "Learn")


def _format_wire_time(timestamp: datetime) -> str:
    return (
        timestamp.astimezone(UTC)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )


def keyword_feeds(
    posts: DataFrame,
    as_of: datetime,
    keywords: Sequence[str] = TRACKED_KEYWORDS,
    language: str = "en",
    days: int = 6,
) -> DataFrame:
    """Return one row per keyword and matching post, for posts with a hashtag in the ``days`` before ``as_of``."""
    since = as_of - timedelta(days=days)
    matches = F.array(
        *(
            F.when(text.matches_keyword("text", keyword), keyword)
            for keyword in dict.fromkeys(keywords)
        )
    )
    return (
        # Wire timestamps sort chronologically as strings, so this coarse filter is pushed down to the Parquet scan.
        posts.filter(
            (F.col("lang") == language)
            & F.col("created_at").between(
                _format_wire_time(since), _format_wire_time(as_of)
            )
        )
        .withColumn("created_at", utc.parse_wire_time("created_at"))
        .filter(text.has_hashtag("text"))
        .select(
            F.explode(matches).alias("keyword"), "id", "author_id", "created_at", "text"
        )
        .filter(
            F.col("keyword").isNotNull()
            & (F.col("created_at") >= since)
            & (F.col("created_at") < as_of)
        )
    )


def keyword_overlap(
    posts: DataFrame, keywords: Sequence[str] = TRACKED_KEYWORDS
) -> DataFrame:
    """For every keyword pair, count the posts matching each and both. Posts that match both are fetched twice."""
    flags = {
        keyword: f"matches_{index}"
        for index, keyword in enumerate(sorted(set(keywords)))
    }
    if len(flags) < 2:
        raise ValueError("an overlap needs at least two different keywords")
    matches = posts.select(
        *(
            text.matches_keyword("text", keyword).alias(flag)
            for keyword, flag in flags.items()
        )
    )
    overlaps = [
        F.struct(
            F.lit(keyword_a).alias("keyword_a"),
            F.lit(keyword_b).alias("keyword_b"),
            F.count_if(flags[keyword_a]).alias("count_a"),
            F.count_if(flags[keyword_b]).alias("count_b"),
            F.count_if(F.col(flags[keyword_a]) & F.col(flags[keyword_b])).alias(
                "both_count"
            ),
        )
        for keyword_a, keyword_b in combinations(flags, 2)
    ]
    return (
        matches.agg(F.array(*overlaps).alias("overlaps"))
        .select(F.inline("overlaps"))
        .withColumn(
            "jaccard", F.expr("try_divide(both_count, count_a + count_b - both_count)")
        )
    )


def hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """Return one row per hashtag in a post's text, with its position among that post's hashtags."""
    return posts.select(
        "id", F.posexplode(text.hashtags("text")).alias("position", "hashtag")
    )
