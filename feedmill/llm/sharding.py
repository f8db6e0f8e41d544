"""Shard documents by jump consistent hashing (Lamping and Veach, 2014).

The shard depends only on the key and the shard count, so no hash ring or lookup table is needed. Scaling from ``n`` to
``n + 1`` shards moves ``1 / (n + 1)`` of the keys, all of them to the new shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike, unique_column_names
from feedmill.llm.workers import ship_library
from feedmill.operators.execution import get_shuffle_partitions

BLOCKS_PER_TASK = 16
# Caps the size of the broadcast offset table (one row per block), and therefore the number of shards.
MAX_BLOCKS = 1 << 20
# The multiplier of the published algorithm's linear congruential generator.
MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key.

    The loop is vectorized over all keys. A key stays active until it jumps past the last shard.
    """
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys
    while len(active_indices):
        states = states * MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            float(1 << 31) / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_of(key: ColumnLike, num_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type. Null is hashed like any other key."""
    if not 1 <= num_shards <= MAX_BLOCKS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_BLOCKS}")
    ship_library(SparkSession.active())

    @F.arrow_udf("int")
    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return compute_shard_ids(F.xxhash64(key))


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each document's ``shard``, based on ``key``, and ``slot``, a consecutive zero-based index within the shard.

    Slots are ordered by a hash of ``doc_id``, giving a reproducible pseudorandom order. To avoid sorting a whole shard
    in one task, shards are split into blocks by hash range, and each block's slots are offset by the row count of the
    preceding blocks. The ids are scanned twice.

    Rows with the same key, including null, go to the same shard. Duplicate ids get adjacent slots in arbitrary order.
    The text column is not inspected.
    """
    hash_col, block_col, offset_col = unique_column_names(
        docs, "rank", "block", "first_slot"
    )
    sharded_df = docs.withColumns(
        {
            "shard": shard_of(key, num_shards),
            hash_col: F.xxhash64(F.lit("slot"), "doc_id"),
        }
    )
    blocks_per_shard = min(
        math.ceil(
            BLOCKS_PER_TASK * get_shuffle_partitions(docs.sparkSession) / num_shards
        ),
        MAX_BLOCKS // num_shards,
    )
    sharded_df = sharded_df.withColumn(
        block_col,
        F.shiftright((F.shiftright(hash_col, 32) + (1 << 31)) * blocks_per_shard, 32),
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(block_col)
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("shard", block_col)
        .count()
        .select("shard", block_col, block_offset.alias(offset_col))
    )
    position = (
        F.row_number().over(Window.partitionBy("shard", block_col).orderBy(hash_col))
        - 1
    )
    return (
        sharded_df.join(F.broadcast(offsets_df), ["shard", block_col])
        .repartitionByRange("shard", block_col)
        .withColumn("slot", F.col(offset_col) + position)
        .drop(hash_col, block_col, offset_col)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write documents as Parquet partitioned by ``shard`` to the new directory ``path``, and return the written data.

    Each file contains a contiguous range of slots in sorted order.
    """
    sharded_df = assign_shards(docs, num_shards, key)
    sharded_df.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
