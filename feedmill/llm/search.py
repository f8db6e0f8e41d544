"""Exact top-k search by inner product, with one M-tree per block of vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike
from feedmill.llm.metric_tree import MetricTree
from feedmill.llm.workers import ship_library

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: ColumnLike, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null, non-finite or overflows 64 bits."""
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    is_valid = F.forall(scaled, lambda component: F.abs(component) < 2.0**63)
    return F.when(is_valid, F.transform(scaled, lambda component: F.floor(component)))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    vector_arrays = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in vector_arrays]
    width = max(map(np.max, lengths))
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in vector_arrays]
    for matrix, vectors, length in zip(matrices, vector_arrays, lengths):
        matrix[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
    return matrices


def _search_block(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(candidates) or not len(queries):
        return MATCH_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    self_match_rows = np.where(
        np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
    )
    candidate_matrix, query_matrix = _to_padded_matrices(candidates, queries)
    rows, scores = MetricTree(candidate_matrix).search(query_matrix, k, self_match_rows)
    valid = rows >= 0
    return pa.table(
        [np.repeat(query_ids, valid.sum(axis=1)), ids[rows[valid]], scores[valid]],
        schema=MATCH_SCHEMA,
    )


def _assign_blocks(
    df: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Deduplicate valid vectors by id and hash them into blocks. Return the result and the block count."""
    num_blocks = max(math.ceil(df.count() / block_rows), 1)
    valid_df = (
        df.filter(
            F.col("vec_id").isNotNull()
            & F.forall("vector", lambda component: component.isNotNull())
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("vector").alias("vector"))
    )
    return (
        valid_df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def top_k_by_inner_product(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return each query's top ``k`` matches, excluding itself, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` whose products fit in 64 bits. Both are hash-partitioned
    into blocks of about ``block_rows`` rows. Each task searches one block's tree with one block of queries, so neither
    side is broadcast, and only ``k`` rows per query and block reach the final merge.

    Ties are broken by ascending id, and a query returns fewer than ``k`` rows if there are too few candidates. Rows
    with a null id, vector or component are dropped. Duplicate ids keep their minimum vector. Shorter vectors are
    zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library(vectors.sparkSession)
    candidates_df, num_candidate_blocks = _assign_blocks(
        vectors, "stored_block", block_rows
    )
    queries_df, num_query_blocks = _assign_blocks(queries, "asked_block", block_rows)

    def replicate_and_group(
        df: DataFrame, block_col: str, num_blocks: int
    ) -> GroupedData:
        replicated_df = df.withColumn(
            block_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        return replicated_df.groupBy("stored_block", "asked_block")

    matches_df = (
        replicate_and_group(candidates_df, "asked_block", num_query_blocks)
        .cogroup(replicate_and_group(queries_df, "stored_block", num_candidate_blocks))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
