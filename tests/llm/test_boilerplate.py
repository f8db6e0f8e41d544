"""Tests for removing boilerplate lines shared across sites."""

from collections import Counter

from feedmill.llm import queries, sql
from feedmill.llm.boilerplate import remove_boilerplate
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    query_table_with_duckdb,
    documents,
)
from tests.support.results import get_query_plan, settings, collect_sorted


def test_sample_corpus_matches_exact_sql_reference(spark, sample_dir):
    cleaned_df = queries.remove_boilerplate(spark, sample_dir)
    assert collect_sorted(cleaned_df) == query_table_with_duckdb(
        sample_dir, "documents", sql.TEXTS_WITHOUT_BOILERPLATE
    )
    assert not cleaned_df.filter("removed_lines > 0").isEmpty()
    assert "Python" not in get_query_plan(cleaned_df)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "menu\nown\n\nown\nmenu", "a"),
        (1, "menu\nown\n\nown\nmenu", "a"),
        (1, "own\nmenu\n", "a"),
        (2, "\n  menu\r\nown\nMenu", "b"),
        (None, "menu", None),
        (None, "\nrare", None),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted(
            remove_boilerplate(documents(spark, rows), min_sites=3),
            "doc_id",
            "text",
            "removed_lines",
        )
    assert actual == [
        (None, "", 1),
        (None, "\nrare", 0),
        (1, "own\n", 1),
        (1, "own\n\nown", 2),
        (1, "own\n\nown", 2),
        (2, "\nown\nMenu", 1),
    ]


def test_threshold_is_exact_with_low_precision_sketch(spark):
    def make_site_text(site: int, site_limit: int) -> str:
        return "\n".join(
            f"on {site_count} sites" for site_count in range(site + 1, site_limit)
        )

    docs = documents(
        spark, [(site, make_site_text(site, 400), str(site)) for site in range(400)]
    )
    cleaned_df = remove_boilerplate(docs, min_sites=150, precision=7)
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (site, make_site_text(site, 150)) for site in range(400)
    ]


def test_spare_first_keeps_one_copy_of_syndicated_article(spark):
    docs = documents(
        spark,
        [(doc_id, "title\nstory", f"site {doc_id}") for doc_id in (None, 7, 8, 9)],
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3, spare_first=True)
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (None, ""),
        (7, "title\nstory"),
        (8, ""),
        (9, ""),
    ]


def test_edge_case_rows_without_boilerplate_are_unchanged(awkward):
    cleaned_df = remove_boilerplate(awkward, min_sites=2)
    assert Counter(collect_sorted(cleaned_df, "doc_id", "text", "source")) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert_other_columns_preserved(cleaned_df, "removed_lines")


def test_empty_input_returns_no_rows(nothing):
    assert remove_boilerplate(nothing).collect() == []
