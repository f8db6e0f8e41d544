"""Tests for mixing sources to target weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmill.llm import mixing, queries
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    documents,
    read_table_rows,
    split_words,
)
from tests.support.results import get_query_plan, settings, collect_sorted


def compute_reference_targets(
    sizes: dict, total_share: float = 1.5, max_repeats: float = 2
) -> dict:
    """Compute targets by iteratively capping sources that exceed ``max_repeats`` and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        budget_per_weight = (
            total_share * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source in weights
            if budget_per_weight * weights[source] > max_repeats * sizes[source]
        ]
        if not sources_over_cap:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        targets[sources_over_cap[0]] = max_repeats * sizes[sources_over_cap[0]]
        del weights[sources_over_cap[0]]
    return targets


def test_sample_corpus_mix_matches_redistributed_targets(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = compute_reference_targets(sizes)
    rows_by_id = {
        row.doc_id: row for row in queries.mix_sources(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row, source = rows_by_id[doc["doc_id"]], doc["source"]
        assert row[1:4] == (
            len(split_words(doc["text"])),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.size * row.copies
        assert abs(row.copies - targets[source] / sizes[source]) < 1


def test_skewed_source_meets_target_regardless_of_partitioning_and_broadcast(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "string(least(id % 10, 3)) AS source"
    )
    weights = {"0": 3, "1": 0.5, "3": 6.5}
    mixed_df = mixing.mix_sources(docs, weights)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted(
            mixing.mix_sources(docs.repartition(5), weights), "doc_id"
        ) == collect_sorted(mixed_df, "doc_id")
    counts = dict(mixed_df.groupBy("source").count().collect())
    assert counts == pytest.approx({"0": 9_000, "1": 1_500, "3": 19_500}, rel=0.05)
    assert "Python" not in get_query_plan(mixed_df)


def test_counts_all_edge_case_rows_and_samples_duplicates_identically(awkward):
    sizes = Counter()
    for _, text, source in EDGE_CASE_DOCUMENTS:
        sizes[source] += len(split_words(text))
    allocated_df = mixing.allocate_copies(awkward, **queries.MIX)
    rows = allocated_df.collect()
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert {row.source: row.target for row in rows} == pytest.approx(
        compute_reference_targets(sizes)
    )
    assert len({row.copies for row in rows if row.doc_id == 8}) == 1
    assert_other_columns_preserved(
        mixing.explode_copies(allocated_df), "size", "rate", "copy", "copies"
    )


def test_excess_budget_is_capped_at_max_repeats_and_skips_empty_source(spark):
    docs = documents(spark, [(1, "abc", "a"), (2, "abcdef", None), (3, None, "empty")])
    mixed_df = mixing.mix_sources(
        docs, [1], total_share=9, max_repeats=2, size=F.col("n_chars")
    )
    assert collect_sorted(mixed_df, "doc_id", "copy", "target") == [
        (1, 0, 6),
        (1, 1, 6),
        (2, 0, 12),
        (2, 1, 12),
    ]


def test_empty_input_returns_no_rows(nothing):
    assert mixing.mix_sources(nothing, **queries.MIX).collect() == []


@pytest.mark.parametrize("weights", [[], [1, -1], {}])
def test_rejects_invalid_weights(nothing, weights):
    with pytest.raises(ValueError):
        mixing.mix_sources(nothing, weights)
