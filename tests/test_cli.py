"""End-to-end CLI tests, from ingesting synthetic search responses to warehouse maintenance."""

import json

import pytest

from feedmill import cli, session
from feedmill.ingest.landing import LANDING, QUARANTINE
from feedmill.streaming.windows import HASHTAG_SENTIMENT
from feedmill.warehouse import layout, retention
from feedmill.warehouse.history import PROFILE_HISTORY
from tests.support.results import collect_sorted, values
from tests.support.rows import (
    make_feed_rows,
    make_post,
    make_search_page_row,
    write_dataset,
)

POSTS = [
    make_post("a", text="fun #one #two", author_id="u", lang="en"),
    make_post("b", "2024-01-06 09:00", text="#one"),
]


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _job: spark)


@pytest.fixture
def data(tmp_path) -> str:
    page = {"data": POSTS, "includes": {"users": [{"id": "u", "username": "someone"}]}}
    feed_rows = make_feed_rows(
        [make_post("c", batch_id=7, hashtags=["#three"])], first_id=100
    )
    return write_dataset(
        tmp_path,
        search_pages=[make_search_page_row(1, page)],
        feed_lines=feed_rows,
        post_archive=POSTS,
    )


@pytest.fixture
def feedmill(lake):
    def run(command: str) -> None:
        cli.main([*command.split(), "--lake", lake.root.path, "--lake-name", lake.name])

    return run


def test_batch_jobs(feedmill, lake, data, capsys):
    feedmill(f"collect --responses {data}/search_pages.parquet --output {data}/lines")
    feedmill(f"land-snapshot --feed {data}/lines")
    feedmill("load-dimensions")
    feedmill(f"land-new-batches --feed {data}/feed_lines.parquet --feed-format parquet")
    feedmill("refresh-warehouse")
    assert "|hashtags|#one|2|" in capsys.readouterr().out.replace(" ", "")

    feedmill("compact-landing")
    feedmill("compact-warehouse")
    for command in (
        "rebuild-dimensions",
        "catch-up",
        "merge-latest",
        "load-facts",
        "profile-history",
    ):
        feedmill(command)
    assert values(lake.table(layout.FACT_USER_TWEETS).read(), "tweet_id") == [
        "a",
        "b",
        "c",
    ]
    assert values(lake.table(PROFILE_HISTORY).read(), "username") == ["someone"]
    feedmill("describe")
    feedmill("check-integrity")
    output = capsys.readouterr().out.replace(" ", "")
    assert "|fact_totals|city_count|" in output
    assert "|tweet_engagement|3|0|0|0|0|" in output


def test_streaming_jobs(feedmill, lake, data):
    feedmill(
        f"collect --responses {data}/search_pages.parquet --output {data}/lines/first"
    )
    feedmill(f"stream-lines --feed {data}/lines --until-caught-up")
    feedmill(
        f"collect --responses {data}/search_pages.parquet --output {data}/lines/second"
    )
    feedmill(f"alternate --feed {data}/lines --cycles 2 --pause 0")
    assert values(lake.table(LANDING).read(), "id") == ["a", "a", "b", "b"]
    assert values(lake.table(layout.DIM_TWEET).read(), "tweet_id") == ["a", "b"]

    feedmill(
        f"train-sentiment --labels {data}/sentiment_labels.parquet --cutoff 2024-02-01"
    )
    feedmill("stream-landed --keep hashtag-sentiment --until-caught-up")
    assert collect_sorted(
        lake.table(HASHTAG_SENTIMENT).read(), "hashtag", "neutral_count"
    ) == [("#one", 1)] * 2 + [("#two", 1)]


def test_text_file_ingestion_is_idempotent_across_jobs(feedmill, lake, tmp_path):
    (feed_dir := tmp_path / "lines").mkdir()
    (feed_dir / "first").write_text(
        f"{json.dumps(make_post('a', batch_id=1))}\nerror\n"
    )
    for command in (
        "land-new-batches",
        "land-new-batches",
        "stream-lines --into raw-lines --until-caught-up",
    ):
        feedmill(f"{command} --feed {feed_dir}")
    feedmill("land-raw --start 2020-01-01")
    assert [lake.table(table).read().count() for table in (LANDING, QUARANTINE)] == [
        1,
        1,
    ]


def test_streamed_pages_load_to_dashboard_once_and_support_erasure_and_archival(
    feedmill, lake, data, spark, capsys
):
    spark.read.parquet(f"{data}/search_pages.parquet").write.parquet(f"{data}/inbox")
    feedmill(f"take-over --exports {data}")
    feedmill(f"stream-pages --responses {data}/inbox --until-caught-up")
    for _ in range(2):
        feedmill("refresh-warehouse --history-at 2024-01-10T12:05")
    assert "|hashtags|#one|2|" in capsys.readouterr().out.replace(" ", "")
    assert values(lake.table(layout.TOTALS_HISTORY).read(), "count_weekend_tweets") == [
        2
    ]

    feedmill(f"pages-to-dashboard --responses {data}/inbox")
    feedmill(f"stream-dashboard --responses {data}/inbox --cycles 1")
    assert values(lake.table(LANDING).read(), "id") == values(
        lake.table(layout.DIM_TWEET).read(), "tweet_id"
    )

    spark.sql("SELECT 'u' AS user_id").write.parquet(f"{data}/requests")
    feedmill(f"erase-accounts --users {data}/requests")
    feedmill("archive-hours --cutoff 2024-02-01")
    assert values(lake.table(retention.ARCHIVE_SPECS[LANDING]).read(), "id") == ["b"]


def test_archive_search_and_predefined_queries_write_results(spark, feedmill, data):
    feedmill(
        f"search-archive --archive {data}/post_archive.parquet --as-of 2024-01-06 --output {data}/found"
    )
    assert collect_sorted(spark.read.parquet(f"{data}/found"), "keyword", "id") == [
        ("Fun", "a")
    ]
    cli.main(
        ["query", "extract_hashtags", "--data", data, "--output", f"{data}/hashtags"]
    )
    assert values(spark.read.parquet(f"{data}/hashtags"), "hashtag") == [
        "#one",
        "#one",
        "#two",
    ]


def test_session_defaults_do_not_override_existing_config(spark, monkeypatch):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    unset_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    monkeypatch.setattr(
        session,
        "DEFAULTS",
        {"spark.sql.session.timeZone": "Europe/Paris", unset_key: "true"},
    )
    try:
        job_session = session.start_session("test")
        assert (
            job_session.conf.get("spark.sql.session.timeZone"),
            job_session.conf.get(unset_key),
        ) == (time_zone, "true")
    finally:
        spark.conf.unset(unset_key)


def test_missing_required_options_fail_fast(capsys):
    with pytest.raises(SystemExit):
        cli.main(["collect", "--lake", "unused"])
    assert "--responses, --output" in capsys.readouterr().err
