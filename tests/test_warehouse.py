"""Test star schema loads using a small synthetic feed with hand-computed expected results."""

import pytest

from feedmill.ingest import lines
from feedmill.operators.execution import cached
from feedmill.sources.lake import Lake
from feedmill.warehouse import (
    dashboard,
    dimensions,
    exports,
    facts,
    history,
    layout,
    refresh,
    upserts,
)
from feedmill.warehouse.layout import Warehouse
from feedmill.warehouse.totals import compute_totals
from tests.support.results import list_data_files, collect_sorted, values
from tests.support.rows import (
    get_arrival_time,
    make_landing_row,
    make_feed_df,
    landing,
    make_post,
)

ALL_TABLES = (*layout.DIMENSION_TABLES, *layout.FACT_TABLES)


def make_feed_post(
    post_id,
    batch_id,
    created_at,
    author_id,
    followers,
    hashtags,
    media=(),
    place=None,
    replies="everyone",
    likes=0,
    **user_flags,
):
    profile = {
        "id": author_id,
        "username": author_id,
        "public_metrics": {"followers_count": followers},
        **user_flags,
    }
    return make_post(
        post_id,
        created_at,
        batch_id=batch_id,
        author_id=author_id,
        user=profile if followers else {},
        hashtags=hashtags,
        attachments={"media_keys": [key for key, _ in media]},
        media=dict(zip(("media_key", "type"), media[0])) if media else None,
        geo=place and {"place_id": place[0]},
        place=place and {"id": place[0], "place_type": place[1]},
        reply_settings=replies,
        public_metrics={"like_count": likes},
    )


PHOTO = ("m1", "photo")
VIDEO = ("m2", "video")
CITY = ("g1", "city")
FIRST_POST = make_feed_post(
    "p1",
    1,
    "2024-01-05 10:15",
    "u1",
    5000,
    ["#AI", "#ai"],
    [PHOTO, VIDEO],
    CITY,
    likes=10,
    verified=True,
)
FEED = [
    FIRST_POST,
    make_feed_post(
        "p2",
        1,
        "2024-01-06 11:00",
        "u1",
        5001,
        ["#AI", "#AI"],
        [PHOTO],
        replies="following",
        verified=True,
    ),
    make_feed_post(
        "p3",
        1,
        "2024-01-07 23:59:59.999",
        "u2",
        1000,
        [],
        [],
        ("g2", "admin"),
        "mentionedUsers",
        protected=True,
    ),
    make_feed_post(
        "p4",
        2,
        "2024-01-05 10:45",
        "u3",
        999,
        ["#café", "#AI"],
        [("m3", "video")],
        CITY,
    ),
    make_feed_post(
        "p5",
        2,
        "2024-01-08 00:00",
        "u9",
        None,
        ["#5G"],
        [("m4", "animated_gif")],
        replies=None,
    ),
    FIRST_POST | {"batch_id": 2, "public_metrics": {"like_count": 11}},
    "error",
]


@pytest.fixture(scope="module")
def landed(spark):
    with cached(
        lines.accepted_lines(lines.parse_lines(make_feed_df(spark, *FEED)))
    ) as accepted_df:
        yield accepted_df


@pytest.fixture
def warehouse(lake) -> Warehouse:
    return Warehouse(lake)


def collect_tables(warehouse, tables=ALL_TABLES):
    return {table.name: collect_sorted(warehouse[table].read()) for table in tables}


def collect_panel_results(warehouse):
    result = {}
    for panel, label, value in dashboard.read_published_results(warehouse).collect():
        result.setdefault(panel, {})[label] = value
    return result


def test_refresh_produces_expected_results_and_is_idempotent(warehouse, landed):
    refresh.refresh(warehouse, landed)
    table_rows = collect_tables(warehouse)
    panel_results = collect_panel_results(warehouse)
    star = warehouse.star()

    assert [len(rows) for rows in table_rows.values()] == [6, 4, 2, 4, 6, 4, 5, 1]
    assert table_rows["fact_user_tweets"] == [
        ("p1", "u1", 2, 1),
        ("p2", "u1", 2, 1),
        ("p3", "u2", 0, 0),
        ("p4", "u3", 2, 1),
        ("p5", None, 1, 1),
    ]
    assert table_rows["fact_totals"] == [
        (None, None, None, None, 3, 2, 1, 1, 1, 2, 1, 1, 1, 1, 2)
    ]
    assert panel_results == {
        "hashtags": {"#AI": 5, "#ai": 2, "#5G": 1, "#café": 1},
        "users": {"u1": 5001, "u2": 1000, "u3": 999},
        "weekdays": {"Monday": 1, "Friday": 3, "Saturday": 1, "Sunday": 1},
        "media": {"photo": 2, "video": 1, "animated_gif": 1},
        "popularity": {"High": 1, "Middle": 2, "Low": 1},
    }
    fanout_df = exports.media_match_sums(star.tweets, star.users, star.media)
    assert collect_sorted(fanout_df, "tweet_id", "num_media") == [
        ("p1", 8),
        ("p2", 4),
        ("p3", 0),
        ("p4", 1),
        ("p5", 1),
    ]
    assert values(
        compute_totals(star, weekend=("Saturday", "Sunday")), "count_weekend_tweets"
    ) == [2]

    refresh.refresh(Warehouse(warehouse.lake), landed)
    assert (collect_tables(warehouse), collect_panel_results(warehouse)) == (
        table_rows,
        panel_results,
    )


def test_refresh_ignores_new_versions_of_already_loaded_posts(warehouse, landed):
    for batch_id in (1, 2):
        refresh.refresh(warehouse, landed.filter(f"batch_id = {batch_id}"))
    engagement_df = warehouse[layout.FACT_TWEET_ENGAGEMENT].read()
    assert collect_sorted(
        engagement_df.filter("tweet_id = 'p1'"), "like_count", "media_count"
    ) == [(10, 2)]
    assert collect_panel_results(warehouse)["hashtags"] == {
        "#AI": 4,
        "#ai": 1,
        "#5G": 1,
        "#café": 1,
    }


def test_refresh_recovers_from_partial_load(warehouse, landed):
    dimensions.load_dimensions(warehouse, landed, [dimensions.TWEET, dimensions.PLACE])
    refresh.refresh(Warehouse(warehouse.lake), landed)
    assert [len(rows) for rows in collect_tables(warehouse).values()] == [
        6,
        4,
        2,
        4,
        6,
        4,
        5,
        1,
    ]


def test_refresh_is_incremental(spark, warehouse, landed, tmp_path, monkeypatch):
    def append_facts_spy(target, star):
        append_calls.append(
            (values(star.tweets, "tweet_id"), values(star.users, "user_id"))
        )
        facts.append_facts(target, star)

    refresh.refresh(warehouse, landed)
    files_before = set(tmp_path.rglob("*.parquet"))
    append_calls = []
    monkeypatch.setattr(refresh, "append_facts", append_facts_spy)
    refresh.refresh(Warehouse(warehouse.lake), landed)
    assert set(tmp_path.rglob("*.parquet")) == files_before

    daily_files = list_data_files(warehouse[dashboard.DAILY_VALUES])
    refresh.refresh(
        warehouse,
        landing(
            spark,
            make_landing_row(
                9, "p9", "2024-01-05 18:00", user_id="u7", hashtags=["#AI"]
            ),
        ),
    )
    assert append_calls == [(["p9"], ["u7"])]
    assert len(daily_files - list_data_files(warehouse[dashboard.DAILY_VALUES])) == 1
    assert collect_panel_results(warehouse)["hashtags"] == {
        "#AI": 6,
        "#ai": 2,
        "#5G": 1,
        "#café": 1,
    }


def test_refresh_with_empty_input_backfills_missing_facts(spark, warehouse, landed):
    refresh.refresh(warehouse, landed.filter("batch_id = 1"))
    dimensions.load_dimensions(warehouse, landed)
    refresh.refresh(Warehouse(warehouse.lake), landing(spark))
    assert values(warehouse[layout.FACT_TWEET_ENGAGEMENT].read(), "tweet_id") == [
        "p1",
        "p2",
        "p3",
        "p4",
        "p5",
    ]


def test_upsert_rewrites_only_affected_id_ranges(spark, warehouse):
    fact_table = warehouse[layout.FACT_TWEET_ENGAGEMENT]
    fact_table.append(
        spark.range(1000)
        .selectExpr("string(shiftleft(id % 10, 48) + id) AS tweet_id")
        .to(fact_table.spec.schema)
    )
    files_before = list_data_files(fact_table)
    upserts.merge_engagement(
        warehouse,
        landing(spark, make_landing_row(1, "10", public_metrics_like_count=3)),
    )
    assert (len(files_before), len(files_before - list_data_files(fact_table))) == (
        10,
        1,
    )
    assert collect_sorted(
        fact_table.read_registered().groupBy("like_count").count()
    ) == [(None, 999), (3, 1)]


def test_reloading_dimension_returns_no_rows(warehouse, landed):
    assert [
        dimensions.load_dimension(warehouse, dimensions.USER, landed).count()
        for _ in range(2)
    ] == [4, 0]


def test_rebuild_discards_existing_dimension_rows(spark, lake, landed):
    refresh.rebuild_dimensions(lake, landed)
    rebuilt = refresh.rebuild_dimensions(
        lake, landing(spark, make_landing_row(1, "only", "2024-02-01 00:00"))
    )
    assert [
        rebuilt[table].read_registered().count() for table in layout.DIMENSION_TABLES
    ] == [1, 0, 0, 0]


def test_catch_up_matches_incremental_loads_every_five_minutes(spark, warehouse):
    # Line n arrives n minutes after noon, so lines 0 to 4 fall in the same refresh window.
    backlog = [
        make_landing_row(
            line_id,
            post_id,
            user_id="u",
            public_metrics_like_count=line_id,
            user_name=str(line_id),
        )
        for line_id, post_id in [
            (0, "a"),
            (4, "a"),
            (5, "a"),
            (6, "b"),
            (9, "b"),
            (10, "b"),
        ]
    ]
    incremental_warehouse = Warehouse(Lake.sandbox(spark))
    for window in range(3):
        dimensions.load_dimensions(
            incremental_warehouse,
            landing(spark, *(row for row in backlog if row["line_id"] // 5 == window)),
        )

    report_df = dimensions.catch_up(warehouse, landing(spark, *backlog))
    assert collect_sorted(
        report_df, "entity_id", "loaded_at", "row_count", "ignored_lines"
    ) == [
        ("a", get_arrival_time(5), 2, 1),
        ("b", get_arrival_time(10), 2, 1),
        ("u", get_arrival_time(5), 2, 4),
    ]
    assert dimensions.catch_up(warehouse, landing(spark, *backlog)).isEmpty()
    assert collect_tables(warehouse, layout.DIMENSION_TABLES) == collect_tables(
        incremental_warehouse, layout.DIMENSION_TABLES
    )


def test_upserts_keep_latest_version_skip_other_partitions_and_are_idempotent(
    spark, warehouse, landed
):
    refresh.refresh(warehouse, landed)
    tweets = warehouse[layout.DIM_TWEET]
    engagement = warehouse[layout.FACT_TWEET_ENGAGEMENT]
    other_partition_files = {
        file for file in list_data_files(tweets) if file.parent.name != "hour=10"
    }
    updates_df = landing(
        spark,
        make_landing_row(21, "p1", public_metrics_like_count=3),
        make_landing_row(20, "p1", public_metrics_like_count=99),
        make_landing_row(22, "p6"),
    )
    expected = [("p1", 3), ("p2", 0), ("p3", 0), ("p4", 0), ("p5", 0), ("p6", None)]
    for new_post_action in ("inserted", "updated"):
        upserts.merge_tweets(warehouse, updates_df)
        assert collect_sorted(upserts.merge_engagement(warehouse, updates_df)) == [
            ("p1", "updated"),
            ("p6", new_post_action),
        ]
        assert collect_sorted(tweets.read(), "tweet_id", "like_count") == expected
        assert collect_sorted(engagement.read(), "tweet_id", "like_count") == expected
    assert other_partition_files < list_data_files(tweets)


def test_profile_history_tracks_versions_for_single_hot_key(spark, warehouse):
    names = ["a"] * 150 + [None] * 2 + ["a"] + ["b", "B"] * 3 + ["a"] * 141
    profile_rows = [
        make_landing_row(line_id, "p", user_id="u", user_name=name)
        for line_id, name in enumerate(names)
    ]
    history.write_profile_history(
        warehouse, landing(spark, *profile_rows, *profile_rows[:50])
    )

    version_starts = [0, 150, 152, 153, 154, 155, 156, 157, 158, 159]
    expected = [
        (
            version,
            names[start],
            get_arrival_time(start),
            end and get_arrival_time(end),
            (end or len(names)) - start,
        )
        for version, (start, end) in enumerate(
            zip(version_starts, [*version_starts[1:], None]), start=1
        )
    ]
    history_df = warehouse[history.PROFILE_HISTORY].read()
    assert (
        collect_sorted(
            history_df, "version", "name", "valid_from", "valid_to", "sighting_count"
        )
        == expected
    )
