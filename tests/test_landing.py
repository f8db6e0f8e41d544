"""Tests for landing table overwrites, incremental appends, partition pruning and compaction."""

import os

import pytest

from feedmill.ingest import landing
from feedmill.ingest.compaction import compact
from feedmill.ingest.line_ids import with_line_ids
from feedmill.plans import sql
from feedmill.plans.ingest import compact_landing
from feedmill.sources.line_files import read_line_files
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import Table
from tests.support import rows
from tests.support.results import (
    assert_matches_sql,
    list_data_files,
    get_query_plan,
    settings,
    collect_sorted,
    values,
)
from tests.support.rows import parse_utc, make_landing_row, make_feed_df, make_post


def append(table, *landing_rows):
    table.append(landing.with_post_hour(rows.landing(table.spark, *landing_rows)))


def test_snapshot_fully_overwrites_previous_snapshot(spark, lake):
    landing.land_snapshot(
        lake, make_feed_df(spark, make_post("old", "2023-06-01 08:00"), "error")
    )
    landing.land_snapshot(lake, make_feed_df(spark, make_post("new"), "{}"))

    table = lake.table(landing.LANDING)
    assert values(table.read_registered(), "id") == ["new"]
    assert values(spark.sql(f"SHOW PARTITIONS {table.name}"), "partition") == [
        "year=2024/month=1/day=5/hour=10"
    ]
    assert len(list_data_files(table)) == 1
    assert collect_sorted(lake.table(landing.QUARANTINE).read(), "value", "reason") == [
        ("{}", "missing_id")
    ]


def test_appends_only_batches_above_high_water_mark_idempotently(spark, lake):
    assert (
        landing.land_new_batches(
            lake,
            make_feed_df(
                spark, make_post("a", batch_id=2), make_post("zero", batch_id=0)
            ),
        )
        == 0
    )
    next_feed_df = make_feed_df(
        spark,
        make_post("rest", batch_id=2),
        make_post("b", batch_id=3),
        make_post("unnumbered"),
        "error",
        first_id=3,
    )
    assert [landing.land_new_batches(lake, next_feed_df) for _ in range(2)] == [2, 3]

    assert values(lake.table(landing.LANDING).read(), "id") == ["a", "b"]
    assert values(lake.table(landing.QUARANTINE).read(), "value") == ["error"]


def test_retry_recovers_from_partial_append(spark, lake, monkeypatch):
    def append_highest_batch_then_fail(table, df):
        if table.spec is not landing.LANDING:
            return original_append(table, df)
        original_append(table, df.filter("batch_id = 2"))
        raise InterruptedError

    feed_df = make_feed_df(
        spark, make_post("a", batch_id=1), make_post("b", batch_id=2)
    )
    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_highest_batch_then_fail)
        landing.land_new_batches(lake, feed_df)

    assert landing.land_new_batches(lake, feed_df) == 0
    assert values(lake.table(landing.LANDING).read(), "id") == ["a", "b"]


def test_high_water_mark_reflects_appends_by_other_writers(spark, lake):
    landing.land_new_batches(lake, make_feed_df(spark, make_post("a", batch_id=1)))
    append(lake.open(landing.LANDING), make_landing_row(2, "b", batch_id=2))
    assert (
        landing.land_new_batches(
            lake, make_feed_df(spark, make_post("b", batch_id=2), first_id=2)
        )
        == 2
    )
    assert values(lake.table(landing.LANDING).read(), "id") == ["a", "b"]


def test_snapshot_resets_high_water_mark(spark, lake):
    landing.land_new_batches(lake, make_feed_df(spark, make_post("a", batch_id=9)))
    landing.land_snapshot(lake, make_feed_df(spark, make_post("b", batch_id=2)))
    assert landing.land_new_batches(lake, make_feed_df(spark)) == 2


def test_time_range_filter_prunes_hourly_partitions(lake):
    table = lake.open(landing.LANDING)
    timestamps = [
        "2023-12-31 22:59",
        "2023-12-31 23:29",
        "2023-12-31 23:30",
        "2024-01-01 00:59",
        "2024-01-01 01:00",
    ]
    append(
        table,
        *(
            make_landing_row(line_id, timestamp, timestamp)
            for line_id, timestamp in enumerate(timestamps)
        ),
    )
    for file in list_data_files(table):
        if file.parent.name in ("hour=22", "hour=1"):
            # Corrupt the file so the read fails unless its partition is pruned.
            file.write_bytes(b"not parquet")

    filtered_df = landing.posts_between(
        table.read(), parse_utc("2023-12-31 23:30"), parse_utc("2024-01-01 01:00")
    )
    assert values(filtered_df, "id") == ["2023-12-31 23:30", "2024-01-01 00:59"]


def test_compaction_deduplicates_keeps_redeliveries_and_skips_compact_partitions(lake):
    table = lake.open(landing.LANDING)
    duplicated_row = make_landing_row(
        1, "a", referenced_tweets=[{"type": "quoted", "id": "b"}], text="kept"
    )
    append(table, duplicated_row, make_landing_row(2, "tidy", "2024-01-05 11:00"))
    append(table, duplicated_row, make_landing_row(3, "a"))
    distinct_rows = [
        row for index, row in enumerate(collect_sorted(table.read())) if index != 0
    ]
    (already_compact_file,) = (
        file for file in list_data_files(table) if file.parent.name == "hour=11"
    )

    assert collect_sorted(compact(table)) == [
        (2024, 1, 5, 10, 3, 2, 1, 2, 1),
        (2024, 1, 5, 11, 1, 1, 1, 1, 1),
    ]
    assert collect_sorted(table.read()) == distinct_rows
    files = list_data_files(table)
    assert already_compact_file in files
    compact(table)
    assert list_data_files(table) == files


def test_compaction_splits_large_partition_without_increasing_file_count(lake):
    table = lake.open(landing.LANDING)
    for _ in range(4):
        append(
            table, *(make_landing_row(line_id, str(line_id)) for line_id in range(200))
        )
    report = compact(table, target_file_bytes=1).first()
    assert (report.rows_after, report.files_before) == (200, 4)
    assert 1 < report.files_after <= 4


def test_daily_appends_compact_to_one_file_per_hour(spark, awkward_dir):
    expected_sql = f"""
        SELECT {sql.load_statement("shared/post_hour")}, count(*) AS rows_before, count(DISTINCT line_id) AS rows_after,
               count(DISTINCT id) AS post_count, count(DISTINCT received_at::DATE) AS files_before,
               1::BIGINT AS files_after
        FROM landing_posts GROUP BY ALL"""
    assert_matches_sql(compact_landing(spark, awkward_dir), awkward_dir, expected_sql)


def test_compaction_uses_one_shuffle_per_rewrite(lake, monkeypatch):
    def capture_plan(_table, df, arrange):
        plans.append(get_query_plan(arrange(df)))

    table, plans = lake.open(landing.LANDING), []
    append(
        table,
        *[make_landing_row(1, "a"), make_landing_row(2, "next day", "2024-01-06 10:00")]
        * 2,
    )
    monkeypatch.setattr(Table, "rewrite", capture_plan)
    compact(table)
    assert [plan.count(") Exchange") for plan in plans] == [1, 1]


def test_line_ids_are_stable_across_input_split_sizes(spark, lake, tmp_path):
    def read_lines_with_ids(max_partition_bytes: int) -> list[tuple]:
        with Scratch(spark, "test") as scratch:
            with settings(
                spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
            ):
                lines_df = with_line_ids(
                    lake, read_line_files(spark.read, str(feed_dir)), scratch
                )
            return collect_sorted(lines_df, "line_id", "value")

    (feed_dir := tmp_path / "feed").mkdir()
    (feed_dir / "b.jsonl").write_text("".join(f"older {i}\n" for i in range(3000)))
    (feed_dir / "a.jsonl").write_bytes(b"same\n\nsame\ncarriage\rreturn")
    os.utime(feed_dir / "b.jsonl", (1_000_000, 1_000_000))
    os.utime(feed_dir / "a.jsonl", (1_000_001, 1_000_001))

    initial_rows = read_lines_with_ids(4096)
    expected = [f"older {i}" for i in range(3000)] + [
        "same",
        "",
        "same",
        "carriage\rreturn",
    ]
    assert initial_rows == list(enumerate(expected, start=initial_rows[0][0]))
    (feed_dir / "0.jsonl").write_text("found late")
    os.utime(feed_dir / "0.jsonl", (999_999, 999_999))
    assert read_lines_with_ids(10_000) == [
        *initial_rows,
        (initial_rows[-1][0] + 1, "found late"),
    ]
