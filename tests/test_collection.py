"""Tests for archive search and enrichment of posts from search responses."""

import uuid
from datetime import timedelta, timezone

from feedmill import schemas
from feedmill.ingest import landing, lines, pages, search
from feedmill.ingest.line_ids import with_line_ids
from feedmill.sources.line_files import read_line_files
from feedmill.sources.scratch import Scratch, materialize
from tests.support.results import collect_sorted, values
from tests.support.rows import (
    parse_utc,
    make_df,
    make_post,
    make_search_page_row,
    make_search_pages_df,
)


def run_enrichment(lake, rows, *columns):
    output_path = (lake.root / uuid.uuid4().hex).path
    pages.collect_to_lines(lake, make_search_pages_df(lake.spark, *rows), output_path)
    return collect_sorted(
        lake.spark.read.json(output_path, schema=pages.COLLECTED_LINE), *columns
    )


def test_search_filters_by_keyword_language_hashtag_and_time_window(spark):
    archive = [
        make_post("first", "2024-03-01 12:00", text="Vélo #a", lang="fr"),
        make_post("last", "2024-03-02 11:59:59.999", text="vélo, TRAIN #a", lang="fr"),
        make_post("too early", "2024-03-01 11:59:59.999", text="vélo #a", lang="fr"),
        make_post("too late", "2024-03-02 12:00", text="vélo #a", lang="fr"),
        make_post("english", "2024-03-02 10:00", text="train #a", lang="en"),
        make_post("untagged", "2024-03-02 10:00", text="train #1", lang="fr"),
    ]
    as_of = parse_utc("2024-03-02 12:00").astimezone(timezone(timedelta(hours=-5)))
    feeds_df = search.keyword_feeds(
        make_df(spark, schemas.POST, archive),
        as_of,
        ["vélo", "Train"],
        language="fr",
        days=1,
    )
    assert collect_sorted(feeds_df, "keyword", "id") == [
        ("Train", "last"),
        ("vélo", "first"),
        ("vélo", "last"),
    ]


def test_user_lookup_uses_last_match_within_same_page(lake):
    users = [
        {"id": "u", "username": "old"},
        None,
        {"username": "no id"},
        {"id": "u", "username": "new"},
    ]
    first_page = {
        "data": [
            make_post("a", author_id="u"),
            make_post("b"),
            make_post("c", author_id="v"),
        ],
        "includes": {"users": users},
    }
    second_page = {
        "data": [make_post("d", author_id="u")],
        "includes": {"users": [{"id": "v", "username": "elsewhere"}]},
    }
    actual = run_enrichment(
        lake,
        [make_search_page_row(1, first_page), make_search_page_row(2, second_page)],
        "id",
        "user.username",
    )
    assert actual == [("a", "new"), ("b", None), ("c", None), ("d", None)]


def test_media_lookup_uses_only_first_attachment(lake):
    media_keys = {"a": ["m1", "m2"], "b": ["missing", "m2"], "c": []}
    media = [{"media_key": "m1", "type": "photo"}, {"media_key": "m2", "type": "video"}]
    page = {
        "data": [
            make_post(post_id, attachments={"media_keys": media_keys[post_id]})
            for post_id in media_keys
        ],
        "includes": {"media": media},
    }
    assert run_enrichment(
        lake, [make_search_page_row(1, page)], "id", "media.type"
    ) == [("a", "photo"), ("b", None), ("c", None)]


def test_assigns_batch_ids_to_usable_pages_per_run_and_quarantines_invalid_pages(lake):
    page = {"data": [make_post("a")]}
    # The truncated response body is synthetic test data.
    rows = [
        make_search_page_row(1, page),
        make_search_page_row(2, page, status_code=429),
        make_search_page_row(3, '{"data": ['),
        make_search_page_row(4, {"data": []}),
        make_search_page_row(5, page, run_id=2),
        make_search_page_row(6, page),
    ]
    for _ in range(2):
        assert run_enrichment(lake, rows, "page_id", "batch_id") == [
            (1, 1),
            (5, 1),
            (6, 2),
        ]
    rejected_pages = collect_sorted(
        lake.table(pages.REJECTED_PAGES).read(), "page_id", "state", "body"
    )
    assert rejected_pages == [
        (2, "failed", rows[1]["body"]),
        (3, "unreadable", '{"data": ['),
    ]


def test_line_file_ingestion_matches_direct_page_ingestion(
    spark, lake, tmp_path, awkward_dir
):
    pages_df = spark.read.parquet(f"{awkward_dir}/search_pages.parquet")
    pages.collect_to_lines(lake, pages_df, str(tmp_path / "lines"))
    with Scratch(spark, "test") as scratch:
        lines_df = with_line_ids(
            lake, read_line_files(spark.read, str(tmp_path / "lines")), scratch
        )
        parsed_df = materialize(lines.parse_lines(lines_df))
    for _ in range(2):
        landing.LandingWriter(lake).land_pages(pages_df)

    columns = schemas.LANDING_FIELDS.names
    accepted_rows = collect_sorted(lines.accepted_lines(parsed_df), *columns)
    assert len(accepted_rows) > 30
    assert accepted_rows == collect_sorted(lake.table(landing.LANDING).read(), *columns)
    assert values(lines.rejected_lines(parsed_df), "value") == values(
        lake.table(landing.PAGE_QUARANTINE).read(), "value"
    )
