"""Test each report against hand-computed results on a small synthetic dataset."""

from datetime import date

import pytest

from feedmill.plans.registry import discover_queries
from tests.support.results import collect_sorted
from tests.support.rows import (
    get_arrival_time,
    parse_utc,
    make_landing_row,
    make_feed_rows,
    get_hour_partition,
    make_post,
    make_search_page_row,
    write_dataset,
)

THURSDAY = date(2024, 1, 4)
FRIDAY = date(2024, 1, 5)
EVE = "2024-01-04 23:00"
MIDNIGHT = "2024-01-05 00:00"
HALF_PAST = "2024-01-05 00:30"
LATE = "2024-01-05 02:00"


def make_landing_post(
    line_id, post_id, created_at, author_id, followers, likes, hashtags, **fields
):
    user_fields = {
        "user_id": author_id,
        "user_username": author_id.upper(),
        "user_public_metrics_followers_count": followers,
    }
    post_fields = {
        "author_id": author_id,
        "hashtags": hashtags,
        "public_metrics_like_count": likes,
    }
    return make_landing_row(
        line_id, post_id, created_at, **user_fields | post_fields | fields
    )


def make_place_fields(place_id, country_code, place_type, bbox):
    return {
        "place_id": place_id,
        "place_country_code": country_code,
        "place_place_type": place_type,
        "place_geo_bbox": bbox,
    }


def make_stored_row(timestamp, **fields):
    return get_hour_partition(parse_utc(timestamp)) | fields


REPLY_FIELDS = {
    "referenced_tweets": [{"type": "replied_to", "id": "p1"}],
    "in_reply_to_user_id": "ann",
}
RETWEET_FIELDS = {"referenced_tweets": [{"type": "retweeted", "id": "p2"}]}
PHOTO_FIELDS = {
    "attachments_media_keys": ["m1"],
    "media_type": "photo",
    "public_metrics_impression_count": 100,
}
ROOT_POST_FIELDS = {
    "conversation_id": "p1",
    "entities_mentions": [{"id": "bob"}],
    **PHOTO_FIELDS,
}
AT_THE_DATE_LINE = make_place_fields("g1", "FJ", "city", "[178,-3,-176,0]")
NOWHERE = make_place_fields("g2", None, "poi", "[]")
LANDING_ROWS = [
    *[make_landing_post(1, "p1", EVE, "ann", 900, 4, ["#a", "#b"], **ROOT_POST_FIELDS)]
    * 2,
    make_landing_post(
        2,
        "p2",
        MIDNIGHT,
        "bob",
        10,
        1,
        ["#a", "#b"],
        conversation_id="p1",
        **REPLY_FIELDS
    ),
    make_landing_post(
        3,
        "p3",
        HALF_PAST,
        "cy",
        20,
        2,
        ["#b", "#a", "#a"],
        **RETWEET_FIELDS,
        **AT_THE_DATE_LINE
    ),
    make_landing_post(
        4,
        "p4",
        LATE,
        "ann",
        950,
        6,
        ["#a"],
        edit_history_tweet_ids=["p1", "p4"],
        **NOWHERE
    ),
    make_landing_post(
        5,
        "p1",
        EVE,
        "ann",
        1050,
        10,
        ["#a", "#b"],
        **ROOT_POST_FIELDS,
        received_at=parse_utc("2024-01-12 12:01")
    ),
]
TWEETS = [
    make_stored_row(
        EVE,
        tweet_id="p1",
        author_id="ann",
        tweet_date=parse_utc(EVE),
        hashtags_list=["#a"],
        media_ids=["m1", "m9"],
    ),
    make_stored_row(
        LATE,
        tweet_id="p2",
        author_id="ann",
        tweet_date=parse_utc(LATE),
        who_can_reply="following",
        like_count=2**31,
    ),
    make_stored_row(
        LATE,
        tweet_id="p3",
        author_id="cy",
        tweet_date=parse_utc(LATE),
        hashtags_list=["#b", "#b"],
        tweet_location="g1",
    ),
]
TABLES = {
    "landing_posts": [row | {"batch_id": 2} for row in LANDING_ROWS],
    "stored_tweets": TWEETS,
    "stored_users": [
        make_stored_row(
            EVE,
            user_id="ann",
            followers_count=900,
            user_popularity="Low",
            verified=True,
        ),
        make_stored_row(
            LATE, user_id="ann", followers_count=1050, user_popularity="Middle"
        ),
        make_stored_row(LATE, user_id="bob", followers_count=10, user_popularity="Low"),
    ],
    "stored_media": [
        make_stored_row(EVE, media_id="m1", media_type="photo"),
        make_stored_row(EVE, media_type="NaN"),
    ],
    "stored_places": [
        make_stored_row(EVE, place_id="g1", place_country_code="NZ"),
        make_stored_row(
            LATE, place_id="g1", place_country_code="FJ", place_type="city"
        ),
    ],
    "stored_engagement": [{"tweet_id": "p1"}, {"tweet_id": "gone"}],
    "post_archive": [
        make_post("a", text="Fun sport"),
        make_post("b", text="fun, FUN"),
        make_post("c", text="funny"),
    ],
    "search_pages": [
        make_search_page_row(
            1, {"data": [make_post("a"), make_post("a"), make_post("b")]}
        ),
        make_search_page_row(
            2, {"data": [make_post("b"), make_post("c")]}, keyword="Sport"
        ),
        make_search_page_row(3, None, status_code=429),
        make_search_page_row(4, {}),
        make_search_page_row(5, "<html>"),
    ],
    "feed_lines": make_feed_rows(
        [
            make_post("p1", batch_id=2),
            make_post("lost", batch_id=2),
            make_post("new", batch_id=3),
        ],
        first_id=6,
    ),
}

EXPECTED = {
    "trending_hashtags": [(FRIDAY, 1, "#a", 3, 1, 3.0)],
    "daily_top_hashtags": [
        (THURSDAY, 1, "#a", 1, 1, None),
        (THURSDAY, 2, "#b", 1, 1, None),
        (FRIDAY, 1, "#a", 3, 3, 1),
        (FRIDAY, 2, "#b", 2, 2, 2),
    ],
    "hashtag_engagement": [
        ("#a", 4, 3, parse_utc(EVE), parse_utc(LATE), 19, 0, 100, "p1"),
        ("#b", 3, 3, parse_utc(EVE), parse_utc(HALF_PAST), 13, 0, 100, "p1"),
    ],
    "hashtag_cooccurrence": [("#a", "#b", 3, 4, 3, 0.75, 1.0)],
    "engagement_by_segment": [
        ("Low", "all", 3, 9, 2.0, None),
        ("Low", "none", 3, 9, 2.0, None),
        ("Middle", "all", 1, 10, 10.0, 0.1),
        ("Middle", "photo", 1, 10, 10.0, 0.1),
        ("all", "all", 4, 19, 4.0, 0.1),
        ("all", "none", 3, 9, 2.0, None),
        ("all", "photo", 1, 10, 10.0, 0.1),
    ],
    "hourly_engagement_trend": [
        (parse_utc(EVE), 1, 10, 1, 10, 10.0, None),
        (parse_utc(MIDNIGHT), 2, 3, 3, 13, 13 / 3, None),
        (parse_utc("2024-01-05 01:00"), 0, 0, 3, 13, 13 / 3, None),
        (parse_utc(LATE), 1, 6, 4, 19, 4.75, None),
    ],
    "engagement_growth": [
        (
            "p1",
            2,
            get_arrival_time(1),
            parse_utc("2024-01-12 12:01"),
            4,
            10,
            0.125,
            6,
            0,
        )
    ],
    "author_scorecard": [
        ("ann", "ANN", 1050, 2, 2, 0, 0, 1, 16, "#a"),
        ("bob", "BOB", 10, 1, 1, 1, 0, 0, 1, "#a"),
        ("cy", "CY", 20, 1, 1, 0, 1, 0, 2, "#a"),
    ],
    "follower_growth": [
        ("ann", date(2024, 1, 10), 950, None, None, None),
        ("ann", date(2024, 1, 12), 1050, date(2024, 1, 10), 100, 50.0),
        ("bob", date(2024, 1, 10), 10, None, None, None),
        ("cy", date(2024, 1, 10), 20, None, None, None),
    ],
    "geo_grid_activity": [(-2, -179, 1, 1, 1)],
    "place_activity_rollup": [
        ("country", "FJ", "all", 1, 1, 1, 2),
        ("country", "unknown", "all", 1, 1, 0, 6),
        ("place", "FJ", "g1", 1, 1, 1, 2),
        ("place", "unknown", "g2", 1, 1, 0, 6),
        ("world", "all", "all", 2, 2, 1, 8),
    ],
    "conversation_summary": [
        ("p1", 2, 1, 2, parse_utc(EVE), parse_utc(MIDNIGHT), True, "ann", 3600)
    ],
    "user_interaction_edges": [
        ("ann", "bob", "mention", 1, parse_utc(EVE), parse_utc(EVE), True),
        ("bob", "ann", "reply", 1, parse_utc(MIDNIGHT), parse_utc(MIDNIGHT), True),
        ("cy", "bob", "retweet", 1, parse_utc(HALF_PAST), parse_utc(HALF_PAST), False),
    ],
    "latest_edit_versions": [
        ("p1", "p4", 2, parse_utc(LATE), None, 2, True),
        ("p2", "p2", 1, parse_utc(MIDNIGHT), None, 1, True),
        ("p3", "p3", 1, parse_utc(HALF_PAST), None, 1, True),
    ],
    "delivery_lag_and_repeats": [
        (
            parse_utc("2024-01-10 12:00"),
            5,
            4,
            4,
            0,
            4,
            131 * 3600 + 33 * 60,
            133 * 3600 + 60,
            3,
        ),
        (
            parse_utc("2024-01-12 12:00"),
            1,
            1,
            0,
            1,
            1,
            181 * 3600 + 60,
            181 * 3600 + 60,
            1,
        ),
    ],
    "collection_yield": [
        ("Fun", date(2024, 1, 10), 4, 1, 1, 1, 1, 3, 2, 2),
        ("Sport", date(2024, 1, 10), 1, 0, 0, 0, 1, 2, 2, 1),
    ],
    "skipped_batch_audit": [(2, 2, 2, 1)],
    "popularity_tier_moves": [("Low", "Middle", 1, 1)],
    "top_hashtags_by_country": [("FJ", 1, "#b", 1)],
    "daily_totals": [
        (THURSDAY, 1, 0, 1, 0, 0, 1, 1, 0, 0),
        (FRIDAY, 2, 1, 0, 0, 1, 0, 0, 0, 1),
    ],
    "distinct_dashboard_counts": [
        ("media", "photo", 1, 1, 1),
        ("popularity", "Low", 2, 2, 1),
        ("popularity", "Middle", 1, 1, 0),
    ],
    "warehouse_integrity_audit": [
        ("tweet_engagement", 1, 2, 1, 0, 0),
        ("tweet_media", 1, 1, 0, 0, 1),
        ("tweet_place", 1, 0, 0, 1, 0),
        ("tweet_user", 1, 1, 1, 1, 0),
        ("user_activity", 0, 2, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_dataset(tmp_path_factory.mktemp("by_hand"), **TABLES)
    return lambda name: discover_queries()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(report, name):
    assert collect_sorted(report(name)) == EXPECTED[name]


def test_weekday_hour_activity_covers_full_week_with_two_active_hours(report):
    activity_df = report("weekday_hour_activity")
    assert activity_df.count() == 168
    active_hours = collect_sorted(activity_df.filter("tweet_count > 0"))
    assert active_hours == [
        ("Friday", 5, 2, True, 2, 2, 1),
        ("Thursday", 4, 23, False, 1, 1, 0),
    ]


def test_keyword_overlap_finds_single_overlapping_pair(report):
    assert collect_sorted(report("keyword_overlap").filter("both_count > 0")) == [
        ("Fun", "Sport", 2, 1, 1, 0.5)
    ]


def test_int32_counter_overflow_is_flagged(report):
    assert collect_sorted(report("narrow_counters"), "tweet_id", "overflow_count") == [
        ("p1", 0),
        ("p2", 1),
        ("p3", 0),
    ]


def test_star_join_fans_out_to_all_author_and_place_versions(report):
    assert collect_sorted(
        report("join_star"),
        "tweet_id",
        "user_popularity",
        "media_id",
        "place_country_code",
    ) == [
        ("p1", "Low", "m1", None),
        ("p1", "Middle", "m1", None),
        ("p2", "Low", None, None),
        ("p2", "Middle", None, None),
        ("p3", None, None, "FJ"),
        ("p3", None, None, "NZ"),
    ]
