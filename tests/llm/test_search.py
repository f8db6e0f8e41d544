"""Tests for exact top-k vector search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.llm import queries, search, sql
from feedmill.llm.metric_tree import MetricTree
from tests.llm.corpora import query_table_with_duckdb
from tests.support.results import collect_sorted
from tests.support.rows import make_df_from_tuples

RNG = np.random.default_rng(4)
VECTOR_DATASETS = {
    "scattered": RNG.integers(-500, 500, (600, 12)),
    "of all sizes": RNG.integers(-9, 9, (600, 3)) * 10 ** RNG.integers(0, 8, (600, 1)),
    "full of ties": RNG.integers(-1, 2, (600, 2)),
    "all zero": np.zeros((600, 4), np.int64),
    "single": np.array([[3, 4]]),
}


def brute_force_top_k(
    vectors: np.ndarray, query_index: int, k: int
) -> list[tuple[int, int]]:
    scores = vectors @ vectors[query_index]
    return [
        (index, scores[index])
        for index in np.argsort(-scores, kind="stable")
        if index != query_index
    ][:k]


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_metric_tree_matches_brute_force(shape):
    vectors = VECTOR_DATASETS[shape]
    indices, scores = MetricTree(vectors, page_size=8).search(
        vectors, 5, np.arange(len(vectors))
    )
    for query_index in range(len(vectors)):
        assert [
            neighbor
            for neighbor in zip(indices[query_index], scores[query_index])
            if neighbor[0] >= 0
        ] == brute_force_top_k(vectors, query_index, 5)


def test_metric_tree_prunes_most_clustered_vectors():
    centroids = RNG.normal(size=(40, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (np.repeat(centroids, 200, axis=0) + RNG.normal(0, 5, (8000, 8))).astype(
        np.int64
    )
    tree = MetricTree(vectors)
    indices, _ = tree.search(vectors[:1], 10, np.array([0]))
    assert list(indices[0]) == [index for index, _ in brute_force_top_k(vectors, 0, 10)]
    assert tree.computed < len(vectors) / 8


def test_sample_embeddings_match_all_pairs_sql_reference(spark, sample_dir):
    assert collect_sorted(
        queries.nearest_vectors(spark, sample_dir)
    ) == query_table_with_duckdb(sample_dir, "embeddings", sql.NEAREST_VECTORS)


def test_breaks_ties_across_blocks_by_smallest_id(spark):
    vectors = VECTOR_DATASETS["full of ties"][:90]
    vectors_df = make_df_from_tuples(
        spark, "vec_id long, vector array<long>", enumerate(vectors.tolist())
    )
    expected = [
        (query_index, rank, *neighbor)
        for query_index in range(90)
        for rank, neighbor in enumerate(brute_force_top_k(vectors, query_index, 4), 1)
    ]
    assert (
        collect_sorted(
            search.top_k_by_inner_product(vectors_df, vectors_df, 4, block_rows=25)
        )
        == expected
    )


def test_excludes_invalid_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    rows = [
        (1, [1.0, -0.26]),
        (2, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (2, [9.0, 9.0]),
        (3, [2.0]),
        (4, []),
        *invalid_rows,
    ]
    vectors_df = make_df_from_tuples(
        spark, "vec_id long, embedding array<float>", rows
    ).withColumns(
        {
            "vector": search.quantize("embedding", 4),
            "score": F.lit("x"),
            "stored_block": F.lit("x"),
        }
    )
    neighbors_df = search.top_k_by_inner_product(
        vectors_df, vectors_df.filter("vec_id IN (1, 5, 7)"), 10
    )
    assert collect_sorted(neighbors_df) == [(1, 1, 3, 32), (1, 2, 2, 4), (1, 3, 4, 0)]
    assert (
        search.top_k_by_inner_product(vectors_df.limit(0), vectors_df, 3).collect()
        == []
    )
    assert (
        search.top_k_by_inner_product(vectors_df, vectors_df.limit(0), 3).collect()
        == []
    )
