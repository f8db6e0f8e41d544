"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from math import ceil, floor

import pytest

from feedmill.analytics import sketches
from feedmill.plans import analytics, sql
from tests.support.results import query_duckdb, collect_sorted
from tests.support.rows import make_landing_row, landing

HASHTAG_OCCURRENCES_SQL = "(FROM (SELECT *, unnest(hashtags) AS hashtag FROM landing_posts) WHERE hashtag IS NOT NULL)"


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_hashtag_reach(spark, data_dir):
    exact_sql = f"""
        SELECT hashtag, count(DISTINCT author_id), count(DISTINCT id), max(created_at)
        FROM {HASHTAG_OCCURRENCES_SQL} GROUP BY hashtag"""
    assert collect_sorted(analytics.approx_hashtag_reach(spark, data_dir)) == [
        (hashtag, approx_count(author_count), approx_count(post_count), last_used)
        for hashtag, author_count, post_count, last_used in sorted(
            query_duckdb(data_dir, exact_sql)
        )
    ]


def assert_heavy_hitters(actual: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {
        hashtag for hashtag, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in actual}
    for hashtag, estimate, reported_total in actual:
        assert exact_counts[hashtag] >= 0.004 * total
        assert abs(estimate - exact_counts[hashtag]) <= ceil(0.001 * total)
        assert reported_total == total


def test_heavy_hitter_hashtags(spark, data_dir):
    exact_counts = dict(
        query_duckdb(
            data_dir,
            f"SELECT hashtag, count(*) FROM {HASHTAG_OCCURRENCES_SQL} GROUP BY 1",
        )
    )
    assert_heavy_hitters(
        collect_sorted(analytics.approx_heavy_hashtags(spark, data_dir)), exact_counts
    )


def test_heavy_hitter_hashtags_when_cardinality_exceeds_sketch_capacity(spark):
    hashtag_expr = (
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 600 IN (1, 2, 4) THEN 'just in' "
    )
    hashtag_expr += "WHEN id % 252 = 5 THEN 'just out' ELSE string(id) END"
    landing_df = spark.range(300_000, numPartitions=8).selectExpr(
        f"array({hashtag_expr}) AS hashtags"
    )
    exact_counts = dict(
        landing_df.selectExpr("hashtags[0] AS hashtag")
        .groupBy("hashtag")
        .count()
        .collect()
    )
    actual = collect_sorted(sketches.frequent_hashtags(landing_df))
    assert [row[0] for row in actual] == ["just in", "third"]
    assert_heavy_hitters(actual, exact_counts)


def test_engagement_quantiles(spark, data_dir):
    exact_sql = f"""
        WITH {sql.load_statement("shared/posts")}
        SELECT tier, replace(metric, 'public_metrics_', ''), list(value ORDER BY value)
        FROM (
            SELECT {sql.load_statement("shared/tier")} AS tier, COLUMNS('^public_metrics_(?:like|retweet|impression)')
            FROM posts
        )
        UNPIVOT (value FOR metric IN (COLUMNS('^public_metrics')))
        GROUP BY ALL"""
    values_by_group = {
        (tier, metric): sorted_values
        for tier, metric, sorted_values in query_duckdb(data_dir, exact_sql)
    }
    actual = collect_sorted(analytics.approx_engagement_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*group, level) for group in sorted(values_by_group) for level in (50, 90, 99)
    ]
    for tier, metric, percentile, estimate, count in actual:
        sorted_values = values_by_group[tier, metric]
        assert count == len(sorted_values)
        assert estimate in sorted_values
        assert bisect_left(sorted_values, estimate) <= ceil(
            (percentile / 100 + 0.005) * count
        )
        assert bisect_right(sorted_values, estimate) >= floor(
            (percentile / 100 - 0.005) * count
        )


def test_quantiles_preserve_bigint_precision(spark):
    landing_df = landing(
        spark, make_landing_row(1, "a", public_metrics_like_count=2**53 + 1)
    )
    assert (
        collect_sorted(sketches.engagement_quantiles(landing_df), "approx_value")
        == [(2**53 + 1,)] * 3
    )


def test_rolling_authors(spark, data_dir):
    exact_sql = """
        WITH rows AS (SELECT created_at::DATE AS day, author_id FROM landing_posts WHERE author_id IS NOT NULL)
        SELECT today, count(DISTINCT author_id) FILTER (day = today),
               count(DISTINCT author_id) FILTER (day > today - 7),
               count(DISTINCT author_id), count(*) FILTER (day = today)
        FROM (SELECT DISTINCT day AS today FROM rows) JOIN rows ON day <= today GROUP BY today ORDER BY today"""
    assert collect_sorted(analytics.approx_rolling_authors(spark, data_dir)) == [
        (
            day,
            approx_count(daily),
            approx_count(weekly),
            approx_count(cumulative),
            row_count,
        )
        for day, daily, weekly, cumulative, row_count in query_duckdb(
            data_dir, exact_sql
        )
    ]


def test_daily_sketches_have_bounded_size_and_merge_without_double_counting(
    spark, lake
):
    # Each day has 100,000 authors, half of whom also posted on the previous day.
    landing_df = spark.range(1_000_000).selectExpr(
        "timestamp_seconds(id DIV 100000 * 86400) AS created_at",
        "string(id % 100000 + id DIV 100000 * 50000) AS author_id",
    )
    sketches.update_author_sketches(
        lake, landing_df.filter("unix_seconds(created_at) < 7 * 86400")
    )
    daily_sketches_df = sketches.update_author_sketches(
        lake, landing_df.filter("unix_seconds(created_at) >= 5 * 86400")
    )
    assert all(len(row.authors) < 17_000 for row in daily_sketches_df.collect())
    assert collect_sorted(sketches.rolling_authors(daily_sketches_df))[-1][1:] == (
        approx_count(100_000),
        approx_count(400_000),
        approx_count(550_000),
        100_000,
    )
