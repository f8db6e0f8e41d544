"""Test that streaming jobs handle out-of-order data and are idempotent on batch replay."""

import random
import signal
import threading
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedmill import schemas
from feedmill.ingest import landing, pages
from feedmill.ingest.compaction import compact
from feedmill.learning import sentiment
from feedmill.plans import sql
from feedmill.plans.streaming import (
    stream_hashtag_sentiment,
    stream_refresh_star_schema,
)
from feedmill.sources.line_files import read_line_files
from feedmill.streaming import (
    authors,
    dashboard,
    intake,
    posts,
    refresh,
    runner,
    windows,
)
from feedmill.streaming.runner import AVAILABLE_NOW, run
from feedmill.warehouse import layout
from tests.support import rows as made_up
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import (
    assert_matches_sql,
    list_data_files,
    query_duckdb,
    collect_sorted,
    values,
)
from tests.support.rows import (
    make_arrow_table,
    make_landing_row,
    make_feed_rows,
    make_post,
    make_search_page_row,
    make_df_from_tuples,
)


class MicroBatchRunner:
    """Runs a streaming job one micro-batch at a time, restarting the query for each batch."""

    def __init__(self, lake, tmp_path: Path, start, schema=schemas.LANDING_POSTS):
        self.lake = lake
        self.start = start
        self.schema = schema
        self.inbox = tmp_path / "inbox"
        self.progress = tmp_path / "lake" / "progress"
        self.inbox.mkdir()
        self.stream = lake.spark.readStream.schema(schema).parquet(str(self.inbox))
        self.batches = 0

    def catch_up(self) -> None:
        run(self.start(self.lake, self.stream, AVAILABLE_NOW))

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(self.schema, rows), self.inbox / f"{self.batches}.parquet"
        )
        self.batches += 1
        self.catch_up()

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between its final write and its checkpoint commit."""
        (commits_dir,) = self.progress.glob("*/commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.catch_up()


@pytest.mark.parametrize(
    ("name", "start", "output"),
    [
        ("stream_reply_latency", posts.start_reply_latency, posts.REPLY_LATENCIES),
        (
            "stream_hourly_activity",
            windows.start_hourly_activity,
            windows.HOURLY_ACTIVITY,
        ),
        (
            "stream_trending_windows",
            windows.start_trending_windows,
            windows.TRENDING_WINDOWS,
        ),
        (
            "stream_live_dashboard",
            dashboard.start_live_dashboard,
            dashboard.LIVE_DASHBOARD,
        ),
        (
            "stream_current_profiles",
            authors.start_current_profiles,
            authors.CURRENT_PROFILES,
        ),
        (
            "stream_author_sessions",
            authors.start_author_sessions,
            authors.AUTHOR_SESSIONS,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_live_tables_match_sql_after_out_of_order_data_and_replay(
    lake, tmp_path, awkward_dir, name, start, output
):
    rows = generate_edge_case_tables()["landing_posts"]
    random.Random(6).shuffle(rows)
    late_rows = [row for row in rows[150:] if row["created_at"].year == 2023]
    job = MicroBatchRunner(lake, tmp_path, start)
    job.deliver(*rows[:150])
    job.deliver(*(row for row in rows[150:] if row["created_at"].year == 2024))
    job.repeat_last_batch()
    job.deliver(*late_rows)

    actual_df = lake.table(output).read_registered().drop(*output.partition_by)
    assert_matches_sql(actual_df, awkward_dir, sql.load_statement(name))


def test_post_deduplication_keeps_first_written_row(lake, tmp_path):
    job = MicroBatchRunner(lake, tmp_path, posts.start_distinct_posts)
    job.deliver(
        make_landing_row(6, "a", author_id="second"),
        make_landing_row(5, "a"),
        make_landing_row(7, "b", "2024-03-01 00:00"),
    )
    job.deliver(
        make_landing_row(1, "a", author_id="late"),
        make_landing_row(8, "old", "2020-01-01 00:00"),
    )
    job.repeat_last_batch()
    actual_rows = collect_sorted(
        lake.table(posts.DISTINCT_POSTS).read(), "id", "line_id", "author_id"
    )
    assert actual_rows == [("a", 5, None), ("b", 7, None), ("old", 8, None)]


@pytest.mark.parametrize(
    ("start", "tables"),
    [
        (posts.start_distinct_posts, [posts.DISTINCT_POSTS]),
        (refresh.start_refresh, [layout.DIM_TWEET, layout.FACT_TWEET_ENGAGEMENT]),
    ],
)
def test_streams_periodically_compact_small_files(
    lake, tmp_path, monkeypatch, start, tables
):
    monkeypatch.setattr(runner, "BATCHES_BETWEEN_TIDYING", 2)
    job = MicroBatchRunner(lake, tmp_path, start)
    job.deliver(make_landing_row(1, "a"))
    job.deliver(make_landing_row(2, "b"))
    for table in map(lake.table, tables):
        assert (table.read_registered().count(), len(list_data_files(table))) == (2, 1)


def test_stale_and_replayed_profiles_leave_data_files_unchanged(lake, tmp_path):
    job = MicroBatchRunner(lake, tmp_path, authors.start_current_profiles)
    table = lake.table(authors.CURRENT_PROFILES)
    job.deliver(make_landing_row(5, "a", user_id="u"))
    files_before = list_data_files(table.log)
    job.repeat_last_batch()
    job.deliver(make_landing_row(4, "b", user_id="u", user_name="older"))
    assert list_data_files(table.log) == files_before
    assert collect_sorted(table.read(), "user_id", "line_id", "name") == [
        ("u", 5, None)
    ]


@pytest.mark.parametrize(
    "start",
    [
        authors.start_current_profiles,
        authors.start_author_sessions,
        dashboard.start_live_dashboard,
        windows.start_hourly_activity,
        windows.start_trending_windows,
    ],
)
def test_late_row_has_bounded_write_amplification(lake, tmp_path, start):
    def make_row(line_id: int) -> dict:
        name = f"n{line_id}"
        created_at = f"2024-01-0{1 + line_id % 2} {line_id // 2 % 24:02}:00"
        return make_landing_row(
            line_id,
            name,
            created_at,
            author_id=name,
            user_id=name,
            hashtags=[f"#{name}"],
        )

    def list_live_files() -> set[Path]:
        return set((tmp_path / "lake" / "live").rglob("*.parquet"))

    job = MicroBatchRunner(lake, tmp_path, start)
    job.deliver(*map(make_row, range(2000)))
    files_before = list_live_files()
    job.deliver(make_row(2000))
    max_rows_written = 5 if start is windows.start_hourly_activity else 40
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows for file in list_live_files() - files_before
        )
        <= max_rows_written
    )


def test_compaction_between_runs_does_not_affect_live_counts(spark, lake):
    def run_and_get_row_counts() -> list[int]:
        run(
            windows.start_hourly_activity(
                lake, refresh.read_landing_stream(lake), AVAILABLE_NOW
            )
        )
        return values(lake.table(windows.HOURLY_ACTIVITY).read(), "row_count")

    for line_id in (1, 2):
        landing.LandingWriter(lake).land(
            made_up.landing(spark, make_landing_row(line_id, "a"))
        )
    assert run_and_get_row_counts() == [2]
    landing.LandingWriter(lake).land(made_up.landing(spark, make_landing_row(3, "a")))
    assert values(compact(lake.open(landing.LANDING)), "files_after") == [1]
    assert run_and_get_row_counts() == [3]


def test_late_post_merges_two_sessions_across_midnight(lake, tmp_path):
    def collect_sessions():
        return collect_sorted(
            lake.table(authors.AUTHOR_SESSIONS).read(),
            "session_start",
            "session_end",
            "post_count",
        )

    event_times = [
        "2024-01-05 23:20",
        "2024-01-06 00:20",
        "2024-01-05 23:50",
        "2024-01-20 09:00",
        "2024-01-06 00:50:00.001",
    ]
    rows = [
        make_landing_row(line_id, f"p{line_id}", event_time, author_id="u")
        for line_id, event_time in enumerate(event_times)
    ]
    before_midnight, after_midnight, late_post, weeks_later, beyond_gap = rows
    job = MicroBatchRunner(lake, tmp_path, authors.start_author_sessions)
    job.deliver(before_midnight, after_midnight)
    assert [count for *_, count in collect_sessions()] == [1, 1]
    job.deliver(weeks_later)
    job.deliver(late_post, before_midnight, beyond_gap, weeks_later)
    assert collect_sessions() == [
        (first["created_at"], last["created_at"], count)
        for first, last, count in [
            (before_midnight, after_midnight, 3),
            (beyond_gap, beyond_gap, 1),
            (weeks_later, weeks_later, 1),
        ]
    ]


def test_raw_lines_are_stored_verbatim_exactly_once(lake, tmp_path):
    job = MicroBatchRunner(lake, tmp_path, intake.start_raw_lines, schemas.FEED_LINES)
    job.deliver(*make_feed_rows([" {cut", ""]))
    job.deliver(*make_feed_rows(["", "a\r\nb"], first_id=3))
    job.repeat_last_batch()
    job.catch_up()
    raw_lines_df = lake.spark.sql(
        f"SELECT line_id, value FROM {lake.name}_landing.raw_lines"
    )
    assert collect_sorted(raw_lines_df) == [
        (1, " {cut"),
        (2, ""),
        (3, ""),
        (4, "a\r\nb"),
    ]


def test_raw_lines_from_text_files_get_increasing_ids_and_land_exactly_once(
    spark, lake, tmp_path
):
    job = MicroBatchRunner(lake, tmp_path, intake.start_raw_lines)
    job.stream = read_line_files(spark.readStream, str(job.inbox))
    (line,) = make_feed_rows([make_post("a")])
    (job.inbox / "lines").write_text(f"{line['value']}\nerror\n{line['value']}\n")
    job.catch_up()
    job.repeat_last_batch()
    raw_table = lake.table(landing.RAW_LINES)
    for _ in range(2):
        landing.land_raw_lines(lake, raw_table)
    first_id, second_id, third_id = values(raw_table.read(), "line_id")
    assert first_id < second_id < third_id
    assert values(lake.table(landing.LANDING).read(), "line_id") == [first_id, third_id]
    assert values(lake.table(landing.QUARANTINE).read(), "line_id") == [second_id]


def test_every_line_lands_or_is_quarantined_exactly_once(lake, tmp_path):
    job = MicroBatchRunner(lake, tmp_path, intake.start_landing, schemas.FEED_LINES)
    job.deliver(*make_feed_rows([make_post("a"), "error"]))
    job.repeat_last_batch()
    job.deliver(
        *make_feed_rows(
            [make_post("a"), make_post("late", "2019-01-01 00:00"), "error"], first_id=3
        )
    )
    job.repeat_last_batch()
    assert collect_sorted(
        lake.table(landing.LANDING).read_registered(), "line_id", "id"
    ) == [(1, "a"), (3, "a"), (4, "late")]
    assert values(lake.table(landing.QUARANTINE).read(), "line_id") == [2, 5]


def test_duplicate_lines_from_text_files_each_land_exactly_once(spark, lake, tmp_path):
    job = MicroBatchRunner(lake, tmp_path, intake.start_landing)
    job.stream = read_line_files(spark.readStream, str(job.inbox))
    (line,) = make_feed_rows([make_post("a")])
    for name in ("first", "second"):
        (job.inbox / name).write_text(f"{line['value']}\nerror\n{line['value']}\n")
        job.catch_up()
    job.repeat_last_batch()
    line_ids = values(lake.table(landing.LANDING).read(), "line_id")
    assert len(line_ids) == len(set(line_ids)) == 4
    assert lake.table(landing.QUARANTINE).read().count() == 2


def test_pages_land_and_invalid_records_are_quarantined_exactly_once(lake, tmp_path):
    job = MicroBatchRunner(
        lake, tmp_path, intake.start_page_landing, schemas.SEARCH_PAGES
    )
    job.deliver(make_search_page_row(1, {"data": [make_post("a", text="#x")]}))
    invalid_pages = [
        make_search_page_row(3, "<html>"),
        make_search_page_row(4, None, status_code=None),
    ]
    job.deliver(
        make_search_page_row(2, {"data": [make_post(None), make_post("a")]}),
        *invalid_pages,
    )
    job.repeat_last_batch()
    landed_df = pages.with_origin(lake, lake.table(landing.LANDING).read())
    assert collect_sorted(landed_df, "page_id", "position", "batch_id", "hashtags") == [
        (1, 0, 1, ["#x"]),
        (2, 1, 2, []),
    ]
    assert collect_sorted(
        lake.table(landing.PAGE_QUARANTINE).read(), "page_id", "position", "reason"
    ) == [(2, 0, "missing_id")]
    assert collect_sorted(
        lake.table(pages.REJECTED_PAGES).read(), "page_id", "state"
    ) == [(3, "unreadable"), (4, "failed")]


def test_refresh_is_idempotent_on_batch_replay(lake, tmp_path):
    job = MicroBatchRunner(lake, tmp_path, refresh.start_refresh)
    job.deliver(make_landing_row(1, "a", public_metrics_like_count=1))
    job.deliver(
        make_landing_row(2, "a", public_metrics_like_count=2),
        make_landing_row(3, "late", "2019-01-01 00:00"),
    )
    job.repeat_last_batch()
    for table in (layout.DIM_TWEET, layout.FACT_TWEET_ENGAGEMENT):
        assert collect_sorted(lake.table(table).read(), "tweet_id", "like_count") == [
            ("a", 1),
            ("late", None),
        ]
    assert collect_sorted(
        lake.table(layout.FACT_TOTALS).read(),
        "count_weekend_tweets",
        "count_week_tweets",
    ) == [(1, 1)]


def test_streaming_refresh_loads_all_ids_with_version_counts_within_bounds(
    spark, awkward_dir
):
    bounds_sql = f"""
        WITH {sql.load_statement("shared/dimension_rows")},
        added AS (SELECT DISTINCT dimension, entity_id, year, month, day, hour, content FROM unknown_offers)
        SELECT dimension, year, month, day, hour, count(DISTINCT entity_id),
               count(DISTINCT entity_id) FILTER (content IS NOT NULL) AS new_ids,
               count(*) - count(content) + new_ids, count(*)
        FROM (FROM stored UNION ALL BY NAME FROM added) GROUP BY dimension, year, month, day, hour ORDER BY ALL"""
    actual_rows = collect_sorted(stream_refresh_star_schema(spark, awkward_dir))
    for (*counts, row_count), (*expected, min_rows, max_rows) in zip(
        actual_rows, query_duckdb(awkward_dir, bounds_sql), strict=True
    ):
        assert counts == expected
        assert min_rows <= row_count <= max_rows


def test_hashtag_sentiment_uses_latest_version_of_each_post(spark, lake, tmp_path):
    training_rows = [("good", "positive", "train"), ("bad", "negative", "train")] * 20
    sentiment.train_and_save(
        lake,
        make_df_from_tuples(
            spark, "text string, label string, split string", training_rows
        ),
    )
    job = MicroBatchRunner(lake, tmp_path, windows.start_hashtag_sentiment)
    job.deliver(
        make_landing_row(2, "a", text="good", hashtags=["#x", "#x"]),
        make_landing_row(3, "b", text="good", hashtags=["#x"]),
        make_landing_row(
            4, "c", "2024-01-01 00:00", text="good", hashtags=["#withdrawn"]
        ),
        make_landing_row(7, "moved", "2024-01-05 23:59", text="good", hashtags=["#x"]),
    )
    job.deliver(
        make_landing_row(1, "a", text="bad", hashtags=["#x"]),
        make_landing_row(5, "b", text="bad", hashtags=["#x", "#y"]),
        make_landing_row(6, "c", "2024-01-01 00:00"),
        make_landing_row(8, "moved", "2024-01-06 00:01", text="bad", hashtags=["#x"]),
    )
    job.repeat_last_batch()
    counts_df = lake.table(windows.HASHTAG_SENTIMENT).read().drop("epoch_day")
    assert collect_sorted(counts_df) == [
        (date(2024, 1, 5), "#x", 1, 0, 1),
        (date(2024, 1, 5), "#y", 0, 0, 1),
        (date(2024, 1, 6), "#x", 0, 0, 1),
    ]


def test_hashtag_sentiment_counts_every_post_once(spark, sample_dir):
    counts_df = stream_hashtag_sentiment(spark, sample_dir)
    totals_df = counts_df.selectExpr(
        "post_date",
        "hashtag",
        "positive_count + neutral_count + negative_count AS posts",
    )
    expected_sql = f"""
        WITH {sql.load_statement("shared/post_hashtags")}
        SELECT post_date, hashtag, count(*) AS posts FROM post_hashtags GROUP BY ALL"""
    assert_matches_sql(totals_df, sample_dir, expected_sql)


def test_source_failure_terminates_query_and_raises(spark, lake, tmp_path):
    job = MicroBatchRunner(lake, tmp_path, intake.start_raw_lines, schemas.FEED_LINES)
    # Deliberately corrupted for the test.
    (job.inbox / "broken.parquet").write_text("not parquet")
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    assert not spark.streams.active


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_query_gracefully(spark, lake, tmp_path, number):
    job = MicroBatchRunner(lake, tmp_path, intake.start_raw_lines, schemas.FEED_LINES)
    query = intake.start_raw_lines(lake, job.stream)
    original_handler = signal.getsignal(number)
    threading.Timer(1, signal.raise_signal, [number]).start()
    with pytest.raises(KeyboardInterrupt):
        run(query)
    assert not spark.streams.active
    assert query.exception() is None
    assert signal.getsignal(number) is original_handler


def test_starting_dashboard_preserves_spark_session_config(spark, lake, tmp_path):
    conf_before = spark.conf.getAll
    MicroBatchRunner(lake, tmp_path, dashboard.start_live_dashboard).catch_up()
    assert spark.conf.getAll == conf_before
