from datetime import date

from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions import text, utc
from feedmill.functions.columns import distinct_items, leaf_paths
from feedmill.functions.posts import popularity_tier
from tests.support.results import collect_sorted
from tests.support.rows import parse_utc, make_df_from_tuples


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    df = make_df_from_tuples(
        spark, f"value {data_type}", [(value,) for value in inputs]
    )
    return dict(collect_sorted(df.select("value", expression)))


def test_extracts_hashtags(spark):
    expected = {
        "#AI #ai #AI": ["#AI", "#ai", "#AI"],
        "#2024 #5G #_ #_x": ["#5G", "#_x"],
        "a#b #a#b ##c": ["#a", "#c"],
        "(#café), #日本 #日本go": ["#café", "#日本go"],
        "é#no #foo-bar": ["#foo"],
        "x\n#next": ["#next"],
        "http://x.example/#frag http://x.example/p#no": ["#frag"],
        "#cafés": ["#cafe"],
        "𝐀#no 😀#yes #𝐀b": ["#yes", "#𝐀b"],
        "plain": [],
        None: [],
    }
    assert evaluate_expression(spark, text.hashtags("value"), expected) == expected


def test_extracts_hashtag_at_end_of_long_text(spark):
    long_text = "#" + "1" * 200_000 + " word" * 50_000 + " #last"
    assert evaluate_expression(spark, text.hashtags("value"), [long_text]) == {
        long_text: ["#last"]
    }


def test_keywords_match_whole_words_ignoring_ascii_case(spark):
    matching = ["sport", "#SPORT", "Sport-day", "sports, sport", "😀sport\n"]
    non_matching = [
        "sports",
        "e_sport",
        "ésport",
        "𝐀sport",
        "sport𝐀",
        "sport2",
        "ſport",
        "",
    ]
    actual = evaluate_expression(
        spark, text.matches_keyword("value", "Sport"), matching + non_matching
    )
    assert {value for value, is_match in actual.items() if is_match} == set(matching)


def test_keywords_match_regex_metacharacters_literally(spark):
    actual = evaluate_expression(
        spark, text.matches_keyword("value", "c++ v.2"), ["I like C++ v.2!", "cc vx2"]
    )
    assert actual == {"I like C++ v.2!": True, "cc vx2": False}


def test_tokenization_excludes_urls_mentions_and_hashtags(spark):
    post_text = "RT @someone: Très BIEN, really! https://x.example/a?b #tag"
    assert evaluate_expression(spark, text.words("value"), [post_text, None]) == {
        post_text: ["rt", "très", "bien", "really"],
        None: [],
    }


def test_parses_only_valid_timestamps_in_exact_wire_format(spark):
    invalid_timestamps = [
        "2023-02-29T08:30:00.000Z",
        "2024-01-10T24:00:00.000Z",
        "2024-01-10T23:59:60.000Z",
        "0000-01-10T08:30:00.000Z",
        "2024-01-10T08:30:00Z",
        "2024-01-10T08:30:00.000+00:00",
        "2024-01-10T08:30:00.000Z\n",
        "2024-01-10 08:30:00",
        "",
    ]
    parsed = evaluate_expression(
        spark,
        utc.parse_wire_time("value"),
        ["2024-02-29T23:59:59.999Z", *invalid_timestamps],
    )
    assert parsed == {
        "2024-02-29T23:59:59.999Z": parse_utc("2024-02-29 23:59:59.999"),
        **dict.fromkeys(invalid_timestamps),
    }


def test_calendar_fields_use_utc_without_rounding_up_fractional_seconds(spark):
    fields = F.struct(
        utc.date_of("value"),
        utc.weekday_name(utc.weekday_number("value")),
        *utc.hour_partition("value").values(),
    )
    expected = {
        parse_utc("2023-12-31 23:59:59.999999"): (
            date(2023, 12, 31),
            "Sunday",
            2023,
            12,
            31,
            23,
        ),
        parse_utc("2024-01-01 00:00"): (date(2024, 1, 1), "Monday", 2024, 1, 1, 0),
        parse_utc("1969-12-31 23:59:59.5"): (
            date(1969, 12, 31),
            "Wednesday",
            1969,
            12,
            31,
            23,
        ),
    }
    assert evaluate_expression(spark, fields, expected, "timestamp") == expected


def test_seconds_between_floors_positive_and_negative_differences(spark):
    expected = {
        parse_utc("2024-01-01 00:00:01.9"): 1,
        parse_utc("2023-12-31 23:59:59.9"): -1,
    }
    assert (
        evaluate_expression(
            spark,
            utc.seconds_between(F.lit(parse_utc("2024-01-01")), "value"),
            expected,
            "timestamp",
        )
        == expected
    )


def test_popularity_tiers(spark):
    expected = {None: "Low", 999: "Low", 1000: "Middle", 5000: "Middle", 5001: "High"}
    assert (
        evaluate_expression(spark, popularity_tier("value"), expected, "bigint")
        == expected
    )


def test_distinct_items_removes_nulls_and_duplicates(spark):
    arrays_df = make_df_from_tuples(
        spark, "items array<string>", [(["b", None, "a", "b"],), ([None],), (None,)]
    )
    assert collect_sorted(arrays_df.select(distinct_items("items"))) == [
        (None,),
        (["b", "a"],),
        ([],),
    ]


def test_landing_columns_match_flattened_line_schema():
    assert sorted("_".join(path) for path in leaf_paths(schemas.LINE)) == sorted(
        schemas.LANDING_FIELDS.names
    )
