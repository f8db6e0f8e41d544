"""Tests for feed line validation and cleaning, using synthetic malformed input."""

import json

from feedmill import schemas
from feedmill.analytics.feed_health import schema_drift
from feedmill.ingest import lines
from tests.support.results import get_query_plan, collect_sorted
from tests.support.rows import parse_utc, make_feed_df, make_post

VALID_LINE = json.dumps(make_post("1"))


def get_rejection_reasons(spark, *values) -> list[str | None]:
    return [
        reason
        for _, reason in collect_sorted(
            lines.parse_lines(make_feed_df(spark, *values)), "line_id", "reason"
        )
    ]


def test_blank_lines_are_rejected_as_empty(spark):
    assert get_rejection_reasons(spark, "", " \t\r\n") == ["empty"] * 2


def test_line_is_malformed_unless_single_json_object(spark):
    malformed_lines = [
        "error",
        "error" + VALID_LINE,
        VALID_LINE[:-1],
        VALID_LINE + "error",
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        VALID_LINE + "]}",
        VALID_LINE + '],"rest":[0',
        f"[{VALID_LINE}]",
        VALID_LINE.replace('"', "'"),
        VALID_LINE.replace("}", ",}"),
        VALID_LINE.replace("}", ', "unknown": NaN}'),
        "null",
        '"text"',
        " ",
    ]
    assert get_rejection_reasons(spark, *malformed_lines) == ["malformed"] * len(
        malformed_lines
    )


def test_type_mismatch_in_known_field_is_malformed(spark):
    type_mismatches = [
        {"id": 1.5},
        {"id": True},
        {"text": {"a": 1}},
        {"lang": ["en"]},
        {"batch_id": "1"},
        {"batch_id": 2**31},
        {"hashtags": "#a"},
        {"hashtags": [["#a"]]},
        {"geo": []},
        {"geo": ""},
        {"public_metrics": {"like_count": 1.5}},
        {"referenced_tweets": [{"id": False}]},
        {"referenced_tweets": ['{"id": "1"}']},
        {"entities": {"mentions": ["nobody"]}},
        {"entities": {"mentions": [7]}},
        {"entities": {"mentions": [{"id": [1]}]}},
        {"user": {"verified": "true"}},
        {"user": {"pinned_tweet_id": ["1"]}},
        {"place": {"geo": {"bbox": ["1.0"]}}},
    ]
    assert get_rejection_reasons(
        spark, *(make_post("1") | fields for fields in type_mismatches)
    ) == ["malformed"] * len(type_mismatches)


def test_first_matching_rejection_reason_is_reported(spark):
    invalid_date_post = {"id": "1", "created_at": "2024-01-32T10:00:00.000Z"}
    invalid_posts = [
        {},
        {"created_at": "soon"},
        {"id": "1"},
        invalid_date_post,
        {"text": 1.5},
    ]
    assert get_rejection_reasons(spark, *invalid_posts) == [
        "missing_id",
        "missing_id",
        "bad_time",
        "bad_time",
        "malformed",
    ]


def test_valid_edge_cases_are_accepted(spark):
    edge_cases = [
        {"id": 10**30},
        {"id": 10**40},
        {"id": 10**40, "text": "[doubtful"},
        {"__end_of_document": "an unknown field"},
        {"id": ""},
        {"text": "true", "lang": "1.5", "author_id": "[1]", "hashtags": ['{"a": 1}']},
        {
            "text": "[",
            "user": {"pinned_tweet_id": []},
            "entities": {"mentions": [None, {"id": 1}, "{'id': null}"]},
        },
        {"unknown": {"id": [True]}},
        {"user": None, "hashtags": [None]},
    ]
    assert get_rejection_reasons(
        spark, f" {VALID_LINE}\r\n", *(make_post("1") | fields for fields in edge_cases)
    ) == [None] * (len(edge_cases) + 1)


def test_accepted_rows_are_flattened_and_cleaned(spark):
    line = make_post(
        "1",
        text="a\r\nb",
        author_id=42,
        user={
            "description": "x\ny",
            "pinned_tweet_id": [],
            "public_metrics": {"followers_count": 2**40},
        },
        entities={"mentions": [{"start": 0, "id": "7"}, "{'username': 'a', 'end': 2}"]},
        place={"geo": {"bbox": [1.5, -2, 3, 4]}},
    )
    accepted_df = lines.accepted_lines(lines.parse_lines(make_feed_df(spark, line)))
    assert accepted_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.LANDING_POSTS
    ]
    (row,) = collect_sorted(accepted_df.drop(*schemas.DELIVERY.names))
    assert {
        name: value
        for name, value in zip(schemas.LANDING_FIELDS.names, row)
        if value is not None
    } == {
        "id": "1",
        "created_at": parse_utc("2024-01-05 10:15"),
        "text": "a\r b",
        "author_id": "42",
        "user_description": "x y",
        "user_public_metrics_followers_count": 2**40,
        "entities_mentions": [{"start": "0", "id": "7"}, {"username": "a", "end": "2"}],
        "referenced_tweets": [],
        "attachments_media_keys": [],
        "place_geo_bbox": "[1.5,-2.0,3.0,4.0]",
    }


def test_schema_drift_handles_deep_nesting_and_keeps_last_duplicate_key(spark):
    nested_json = '{"a":' * 200 + "1" + "}" * 200
    duplicate_key_json = '{"geo": {"place_id": 1, "place_id": "g"}, "x": {"gone": 1}, "x": [], "hollow": {}}'
    drift_df = schema_drift(
        make_feed_df(
            spark,
            nested_json,
            duplicate_key_json,
            duplicate_key_json,
            '{"n": NaN}',
            '[{"n": 1}]',
            '{"n": 1} 2',
        )
    )
    assert collect_sorted(drift_df, "path", "json_type", "line_count", "is_landed") == [
        (".".join("a" * 200), "number", 1, False),
        ("geo.place_id", "string", 2, True),
        ("x", "array", 2, False),
    ]


def test_schema_drift_counts_each_line_once_per_path_without_python_udf(spark):
    drift_df = schema_drift(
        make_feed_df(
            spark,
            '{"a.b": 1, "a": {"b": 2.5, "": null}}',
            '{"a": 1}],[{"a": 1}',
            '{"a": 1},2',
        )
    )
    assert collect_sorted(drift_df, "path", "json_type", "line_count") == [
        ("a.", "null", 1),
        ("a.b", "number", 1),
    ]
    assert "Arrow" not in get_query_plan(drift_df)
