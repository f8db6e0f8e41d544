"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from feedmill.plans import analytics, ingest, warehouse
from feedmill.plans.registry import discover_queries
from tests.support.results import get_query_plan, settings

QUERIES = discover_queries()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate tables too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "join_star",
        "media_match_sums",
        "author_scorecard",
        "daily_top_hashtags",
        "hashtag_cooccurrence",
        "top_hashtags_by_country",
        "user_interaction_edges",
        "delivery_lag_and_repeats",
    ],
)
def test_joins_are_equi_joins_without_forced_broadcasts(spark, awkward_dir, name):
    join_operators = {
        operator
        for operator in get_plan_operators(QUERIES[name](spark, awkward_dir))
        if re.search("Join|Cartesian", operator)
    }
    assert join_operators == {"SortMergeJoin"}


@pytest.mark.parametrize(
    "name",
    [
        "daily_totals",
        "warehouse_integrity_audit",
        "conversation_summary",
        "collection_yield",
    ],
)
def test_reports_avoid_unnecessary_joins_and_python_udfs(spark, awkward_dir, name):
    assert not re.search(
        "Join|Cartesian|Python",
        " ".join(get_plan_operators(QUERIES[name](spark, awkward_dir))),
    )


@pytest.mark.parametrize(
    "name",
    ["search_keyword_feeds", "extract_hashtags", "union_batches", "narrow_counters"],
)
def test_row_level_jobs_do_not_shuffle(spark, awkward_dir, name):
    assert "Exchange" not in get_plan_operators(QUERIES[name](spark, awkward_dir))


def test_search_filters_are_pushed_down(spark, awkward_dir):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*",
        get_query_plan(ingest.search_keyword_feeds(spark, awkward_dir)),
    )
    assert "EqualTo(lang,en)" in pushed_filters
    assert "GreaterThanOrEqual(created_at,2024-01-04T00:00:00.000Z)" in pushed_filters


def test_top_hashtags_prunes_columns_and_avoids_full_sort(spark, awkward_dir):
    result_df = warehouse.top_hashtags(spark, awkward_dir)
    assert "ReadSchema: struct<hashtags_list:array<string>>" in get_query_plan(
        result_df
    )
    assert "TakeOrderedAndProject" in get_plan_operators(result_df)


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir):
    operators = get_plan_operators(analytics.trending_hashtags(spark, awkward_dir))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_filters_do_not_duplicate_json_parsing(spark, awkward_dir):
    assert (
        get_query_plan(ingest.parse_post_links(spark, awkward_dir)).count(
            "from_json(StructField(items"
        )
        == 1
    )


def test_tweets_with_null_location_skip_place_join(spark, awkward_dir):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*",
            get_query_plan(warehouse.join_star(spark, awkward_dir)),
        )
    )
    assert "IsNull(tweet_location)" in pushed_filters
    assert "IsNotNull(tweet_location)" in pushed_filters
