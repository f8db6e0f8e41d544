"""Tests for archival, user erasure and legacy table migration, using synthetic posts."""

import pytest

from feedmill import schemas
from feedmill.ingest.landing import ARRIVALS, LANDING, LandingWriter
from feedmill.sources.tables import Table
from feedmill.streaming import windows
from feedmill.streaming.refresh import read_landing_stream
from feedmill.streaming.runner import AVAILABLE_NOW, run
from feedmill.warehouse import dashboard, layout, legacy, refresh, retention
from feedmill.warehouse.layout import Warehouse
from tests.support.results import list_data_files, collect_sorted, values
from tests.support.rows import (
    parse_utc,
    make_landing_row,
    make_df,
    get_hour_partition,
    landing,
)


def make_landing_post(
    line_id: int, post_id: str, created_at: str, author_id: str, **fields
) -> dict:
    return make_landing_row(
        line_id,
        post_id,
        created_at,
        author_id=author_id,
        user_id=author_id,
        hashtags=[f"#{post_id}"],
        **fields,
    )


POSTS = [
    *[
        make_landing_post(
            1,
            "old",
            "2024-01-03 09:00",
            "gone",
            received_at=parse_utc("2024-01-03 10:00"),
        )
    ]
    * 2,
    make_landing_post(2, "early", "2024-01-05 09:59", "hidden", user_protected=True),
    make_landing_post(3, "neighbour", "2024-01-05 09:00", "open"),
    make_landing_post(4, "recent", "2024-01-05 10:00", "open"),
]


@pytest.fixture
def warehouse(spark, lake) -> Warehouse:
    LandingWriter(lake).land(landing(spark, *POSTS))
    refresh.refresh(Warehouse(lake), landing(spark, *POSTS))
    return Warehouse(lake)


def run_with_injected_failure(monkeypatch, method_name: str, spec, job) -> None:
    """Run a job and force it to fail when it calls ``method_name`` on the table matching ``spec``."""
    original_method = getattr(Table, method_name)

    def fail_on_target_table(table, *args):
        if table.spec is spec:
            raise InterruptedError
        return original_method(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, method_name, fail_on_target_table)
        job()


def test_archival_recovers_from_two_failures_without_data_loss_or_duplication(
    spark, lake, warehouse, monkeypatch
):
    def run_archival() -> None:
        retention.archive_hours_before(Warehouse(lake), parse_utc("2024-01-05 10:00"))

    recent_files = {
        file
        for file in list_data_files(warehouse[LANDING])
        if file.parent.name == "hour=10"
    }
    run_with_injected_failure(
        monkeypatch, "_save_rewrite", layout.FACT_USER_ACTIVITY, run_archival
    )
    assert lake.open(LANDING).read().count() == len(POSTS)
    run_with_injected_failure(
        monkeypatch, "_apply_rewrite", layout.FACT_USER_ACTIVITY, run_archival
    )
    LandingWriter(lake).land(
        landing(spark, make_landing_post(5, "late", "2024-01-03 09:30", "gone"))
    )
    run_archival()

    def read_archive(spec):
        return lake.table(retention.ARCHIVE_SPECS[spec]).read_registered()

    assert values(read_archive(LANDING), "id") == [
        "early",
        "late",
        "neighbour",
        "old",
        "old",
    ]
    assert values(read_archive(layout.FACT_USER_ACTIVITY), "user_id") == [
        "gone",
        "hidden",
    ]
    assert values(warehouse[layout.FACT_USER_ACTIVITY].read(), "user_id") == ["open"]
    assert list_data_files(warehouse[LANDING]) == recent_files
    assert spark.sql(f"SHOW PARTITIONS {warehouse[LANDING].name}").count() == 1
    assert "old" not in values(warehouse[ARRIVALS].read(), "id")
    assert values(warehouse[dashboard.TOP_HASHTAGS].read(), "hashtag") == ["#recent"]


def test_interrupted_erasure_completes_on_retry_and_preserves_streaming_counts(
    spark, lake, warehouse, monkeypatch
):
    def run_erasure() -> None:
        reopened_warehouse = Warehouse(lake)
        retention.erase_users(
            reopened_warehouse, retention.get_protected_user_ids(reopened_warehouse)
        )

    def compute_streaming_counts() -> list:
        run(
            windows.start_hourly_activity(
                lake, read_landing_stream(lake), AVAILABLE_NOW
            )
        )
        return values(lake.table(windows.HOURLY_ACTIVITY).read(), "row_count")

    assert compute_streaming_counts() == [1, 2, 2]
    unaffected_files = {
        file
        for file in list_data_files(warehouse[LANDING])
        if "day=5/hour=9" not in str(file)
    }
    run_with_injected_failure(
        monkeypatch, "_apply_rewrite", layout.FACT_TWEET_ENGAGEMENT, run_erasure
    )
    run_erasure()

    for spec in (
        LANDING,
        ARRIVALS,
        layout.DIM_TWEET,
        layout.FACT_TWEET_ENGAGEMENT,
        layout.FACT_USER_TWEETS,
    ):
        assert set(values(warehouse[spec].read(), retention.get_id_column(spec))) == {
            "old",
            "neighbour",
            "recent",
        }
    assert values(warehouse[layout.FACT_USER_ACTIVITY].read(), "user_id") == [
        "gone",
        "open",
    ]
    assert "#early" not in values(warehouse[dashboard.DAILY_VALUES].read(), "label")
    assert unaffected_files < list_data_files(warehouse[LANDING])
    assert compute_streaming_counts() == [1, 2, 2]


def test_incremental_refresh_after_legacy_migration(spark, lake):
    hour_partition = get_hour_partition(parse_utc("2024-01-05 10:00"))
    media_rows = [("m1", "NaN"), ("m1", None), ("NaN", "photo"), ("m2", "video")]
    media_df = make_df(
        spark,
        schemas.DIM_MEDIA,
        [
            hour_partition | {"media_id": media_id, "media_type": media_type}
            for media_id, media_type in media_rows
        ],
    )
    warehouse = Warehouse(lake)
    assert collect_sorted(
        legacy.migrate_legacy_tables(warehouse, {layout.DIM_MEDIA: media_df})
    ) == [("dim_media", 4, 1, 1, 1, 2)]
    (rejected_json,) = values(warehouse[legacy.REJECTED_ROWS].read(), "content")
    assert '"media_type":"photo"' in rejected_json

    new_rows = (
        make_landing_row(n, f"p{n}", media_media_key=f"m{n}", media_type="photo")
        for n in (2, 3)
    )
    refresh.refresh(warehouse, landing(spark, *new_rows))
    assert collect_sorted(warehouse[dashboard.MEDIA_TYPE_COUNTS].read()) == [
        ("photo", 1),
        ("video", 1),
    ]
