"""Bin-pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.corpus import estimate_partition_count
from feedmill.llm.tokenizing import Vocabulary
from feedmill.llm.workers import to_binary_array, lengths_to_offsets, ship_library

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACED_PIECE_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"
TOKENS_PER_BATCH = 1 << 21


class _SizeBuckets:
    """Items bucketed by size, up to a capacity. A bitmap of non-empty buckets gives fast nearest-size lookups."""

    def __init__(self, capacity: int):
        self._items: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._stocked = 0

    def put(self, size: int, item: int) -> None:
        self._items[size].append(item)
        self._stocked |= 1 << size

    def _take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            self._stocked ^= 1 << size
        return self._items[size].pop()

    def take_largest(self, max_size: int) -> int | None:
        bitmap = self._stocked & ((2 << max_size) - 1)
        return self._take(bitmap.bit_length() - 1) if bitmap else None

    def take_smallest(self, min_size: int) -> int | None:
        bitmap = self._stocked >> min_size
        return (
            self._take(min_size + (bitmap & -bitmap).bit_length() - 1)
            if bitmap
            else None
        )


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items with lengths from 1 to ``capacity`` into bins and return the item indices in each bin.

    A bin holds at most two items larger than a third of the capacity, so placing those is a matching problem. Pairing
    the largest unmatched item with the largest item that still fits yields a maximum matching. The smaller items are
    then placed using best-fit decreasing.
    """
    bins: list[list[int]] = []
    free_space: list[int] = []
    large_items = _SizeBuckets(capacity)
    bins_by_free_space = _SizeBuckets(capacity)

    def add_to_bin(items: list[int], bin_index: int | None) -> None:
        if bin_index is None:
            bin_index = len(bins)
            bins.append([])
            free_space.append(capacity)
        bins[bin_index] += items
        free_space[bin_index] -= sum(lengths[item] for item in items)
        bins_by_free_space.put(free_space[bin_index], bin_index)

    small_items = []
    for item, length in enumerate(lengths):
        if 3 * length > capacity:
            large_items.put(length, item)
        else:
            small_items.append(item)
    while (item := large_items.take_largest(capacity)) is not None:
        paired_item = large_items.take_largest(capacity - lengths[item])
        add_to_bin([item] if paired_item is None else [item, paired_item], None)
    for item in sorted(small_items, key=lengths.__getitem__, reverse=True):
        add_to_bin([item], bins_by_free_space.take_smallest(lengths[item]))
    return bins


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document into pieces aligned to its end, so only the first can be shorter than ``capacity``."""
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    )
    bounds = np.append(
        np.maximum(
            offsets[doc_index + 1] - (piece_counts[doc_index] - piece_index) * capacity,
            offsets[doc_index],
        ),
        len(token_ids),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": bounds[:-1] - offsets[doc_index],
            "length": np.diff(bounds),
            "ids": to_binary_array(token_ids, bounds),
        }
    )


def _pack_pool(
    pool: pa.RecordBatch, partition_id: int, capacity: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Pack one partition's pieces and yield them in sequence order, with token ids widened to 32 bits."""
    sort_keys = [
        pool[name].fill_null(0).to_numpy() for name in ("length", "piece", "doc_id")
    ]
    deterministic_order = np.lexsort(sort_keys)
    bins = pack_lengths(sort_keys[0][deterministic_order].tolist(), capacity)
    bins_per_batch = math.ceil(TOKENS_PER_BATCH / capacity)
    for start in range(0, len(bins), bins_per_batch):
        batch_bins = bins[start : start + bins_per_batch]
        pieces = pool.take(
            deterministic_order[[item for items in batch_bins for item in items]]
        )
        counts = np.array([len(items) for items in batch_bins])
        bounds = lengths_to_offsets(pieces["length"].to_numpy())
        token_ids = np.frombuffer(
            pieces["ids"].buffers()[2], id_type, bounds[-1]
        ).astype("<u4")
        yield (
            pieces.drop_columns(["ids"])
            .append_column("ids", to_binary_array(token_ids, bounds))
            .append_column(
                "sequence_id",
                np.repeat(
                    (partition_id << 32) + start + np.arange(len(batch_bins)), counts
                ),
            )
            .append_column(
                "offset",
                bounds[:-1]
                - np.repeat(bounds[lengths_to_offsets(counts)[:-1]], counts),
            )
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    pool_bytes: int = 48 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece with schema ``PLACED_PIECE_SCHEMA``.

    ``ids`` holds token ids as little-endian unsigned 32-bit integers, and each document ends with the vocabulary's EOS
    token. A document longer than ``capacity`` is split into full-length pieces, with any remainder in the first piece.
    ``start`` is a piece's token offset in its document, and ``offset`` is its position in its sequence. Pieces with the
    same ``sequence_id`` are contiguous from offset 0.

    Pieces are distributed round-robin into partitions of about ``pool_bytes`` of text, which spreads sources, very
    large documents and duplicate rows evenly. This is the only shuffle. Each task then packs one partition with
    :func:`pack_lengths`.

    Null or empty text produces only the EOS token. Duplicate rows are packed separately, and document ids are passed
    through, including nulls. Ties between equal-length pieces are broken by document id. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    ship_library(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in vocabulary.encode_documents(batches):
            yield _split_into_pieces(doc_ids, token_ids, offsets, capacity)

    id_type = vocabulary.id_type

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            pool = pa.concat_batches([first_batch, *batches])
            yield from _pack_pool(
                pool, TaskContext.get().partitionId(), capacity, id_type
            )

    return (
        texts.mapInArrow(tokenize_and_split, PIECE_SCHEMA)
        .repartition(estimate_partition_count(texts, pool_bytes))
        .mapInArrow(pack_partition, PLACED_PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .withColumns(
            {
                "ids": token_ids,
                "doc_ids": F.col("parts.doc_id"),
                "offsets": F.col("parts.offset"),
            }
        )
        .drop("parts")
    )
