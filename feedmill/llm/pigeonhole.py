"""Link 64-bit fingerprints within a Hamming distance by the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into parts, each with a threshold of at least -1. If the sum of ``threshold + 1`` over all parts
exceeds the maximum distance, any matching fingerprint is within the threshold in at least one part. Each fingerprint is
indexed by its value in every part. It then probes the buckets within its own thresholds, which are chosen to minimize
the estimated number of candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.workers import lengths_to_offsets, iter_chunks, ship_library
from feedmill.operators.joins import lookup_join
from feedmill.sources.scratch import Scratch

BITS = 64
# Exact histograms are built over slices of a part up to this many bits wide. Slices are assumed to be independent.
SLICE_BITS = 11
ROWS_PER_BATCH = 1 << 20


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def _mask(bits) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(1 << int(bit) if bit < BITS - 1 else -1 << int(bit) for bit in bits)


def _slices(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / SLICE_BITS))


def _slice_values(bit_matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return bit_matrix[:, bits] @ (1 << np.arange(len(bits)))


def _aggregate_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of unpacked fingerprints and sum the resulting fixed-shape arrays."""
    total = count_fn(np.zeros((0, BITS), np.uint8))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(unpack_bits(batch["fingerprint"].to_numpy()))
                for batch in batches
            ),
            0 * total,
        ).ravel()
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(counts),
                "count": counts[counts > 0].astype(np.int64),
            }
        )

    partial_counts = fingerprints.mapInArrow(count_partition, "cell long, count long")
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        total.flat[cell] = count
    return total


def group_correlated_bits(
    cooccurrences: np.ndarray, num_fingerprints: int, num_parts: int
) -> list[np.ndarray]:
    """Group bits into parts of near-equal width, greedily adding the unassigned bit most correlated with each part.

    This confines common bit patterns to a few parts, which fingerprints with those patterns can skip when probing.
    """
    joint_probs = cooccurrences / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev)) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for remaining_parts in range(num_parts, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(np.array(group))
    return groups


@dataclass(frozen=True)
class _Part:
    bits: np.ndarray
    # rings[slice][distance, value] is the fraction of fingerprints at exactly that Hamming distance from the value.
    rings: list[np.ndarray]

    def flips(self, threshold: int) -> np.ndarray:
        return np.array(
            [
                _mask(bits)
                for count in range(threshold + 1)
                for bits in combinations(self.bits, count)
            ]
        )

    def costs(self, bit_matrix: np.ndarray, num_fingerprints: int) -> np.ndarray:
        """Estimate each fingerprint's cost (candidates plus probes) for every threshold, starting at -1."""
        num_distances = len(self.rings[0])
        probs = np.eye(num_distances, 1)
        for bits, histograms in zip(_slices(self.bits), self.rings):
            slice_probs = histograms[:, _slice_values(bit_matrix, bits)]
            probs = np.array(
                [
                    (probs[: dist + 1] * slice_probs[dist::-1]).sum(axis=0)
                    for dist in range(num_distances)
                ]
            )
        probe_counts = np.array(
            [math.comb(len(self.bits), dist) for dist in range(num_distances)]
        )
        return np.pad(
            np.cumsum(num_fingerprints * probs.T + probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )


def _distance_histograms(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    histograms = np.zeros((max_distance + 1, len(frequencies)))
    histograms[0] = frequencies
    for bit in range(SLICE_BITS):
        histograms[1:] += histograms[:-1, np.arange(len(frequencies)) ^ (1 << bit)]
    return histograms


def _measure_parts(
    fingerprints: DataFrame, num_fingerprints: int, num_parts: int, max_distance: int
) -> list[_Part]:
    cooccurrences = _aggregate_bit_counts(
        fingerprints, lambda bit_matrix: bit_matrix.T.astype(float) @ bit_matrix
    )
    groups = group_correlated_bits(cooccurrences, num_fingerprints, num_parts)

    def count_slice_values(bit_matrix: np.ndarray) -> np.ndarray:
        values = (
            _slice_values(bit_matrix, bits)
            for group in groups
            for bits in _slices(group)
        )
        return np.array(
            [np.bincount(value, minlength=1 << SLICE_BITS) for value in values]
        )

    frequencies = iter(
        _aggregate_bit_counts(fingerprints, count_slice_values)
        / max(num_fingerprints, 1)
    )
    return [
        _Part(
            group,
            [
                _distance_histograms(next(frequencies), max_distance)
                for _ in _slices(group)
            ],
        )
        for group in groups
    ]


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost valid thresholds per fingerprint and part, using dynamic programming over the parts.

    ``costs[part][fingerprint, units]`` is the cost of threshold ``units - 1``. The units must sum to the last index.
    """
    num_rows, width = costs[0].shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(width), (num_rows, width))
    ]
    for cost in costs[1:]:
        options = [
            cost[:, : budget + 1] + min_costs[:, budget::-1] for budget in range(width)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    units = np.zeros((num_rows, len(costs)), int)
    remaining_units = np.full(num_rows, width - 1)
    for part in reversed(range(len(costs))):
        units[:, part] = choices[part][np.arange(num_rows), remaining_units]
        remaining_units -= units[:, part]
    return units - 1


def _bucket_entries(
    fingerprints: np.ndarray, parts: list[_Part], num_fingerprints: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's bucket entries, flagged as index entries (``filed``), probes (``probing``) or both."""
    bit_matrix = unpack_bits(fingerprints)
    allocation = allocate_thresholds(
        [part.costs(bit_matrix, num_fingerprints) for part in parts]
    )
    for part, thresholds in zip(parts, allocation.T):
        for threshold in np.unique(thresholds):
            flip_masks = part.flips(max(threshold, 0))
            selected = fingerprints[thresholds == threshold]
            for chunk in np.array_split(
                selected, math.ceil(len(selected) * len(flip_masks) / ROWS_PER_BATCH)
            ):
                yield pa.record_batch(
                    {
                        "bucket": (
                            (chunk & _mask(part.bits))[:, None] ^ flip_masks
                        ).ravel(),
                        "fingerprint": np.repeat(chunk, len(flip_masks)),
                        "filed": np.tile(flip_masks == 0, len(chunk)),
                        "probing": np.full(
                            len(chunk) * len(flip_masks), threshold >= 0
                        ),
                    }
                )


def _round_robin_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across ``num_masks`` masks."""
    set_bits = F.filter(
        F.lit([_mask([bit]) for bit in range(BITS)]),
        lambda bit_mask: bit_mask.bitwiseAND(bits) != 0,
    )

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            assigned_bits,
            F.lit(0).cast("long"),
            lambda acc, bit_mask: acc.bitwiseOR(bit_mask),
        )

    return F.transform(F.lit(list(range(num_masks))), build_mask)


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Repeatedly split buckets larger than ``bucket_size`` without separating any pair within ``max_distance``.

    The bits that vary within a bucket are distributed across ``max_distance + 1`` masks, so a matching pair must agree
    on at least one mask. Buckets with at most ``max_distance`` varying bits are not split.
    """
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    sub_buckets = F.transform(
        "masks",
        lambda mask: F.xxhash64("bucket", mask, mask.bitwiseAND(F.col("fingerprint"))),
    )
    finalized_entries = []
    while True:
        oversized, oversized_count = scratch.store_counted(
            entries.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(
                (F.col("size") > bucket_size) & (F.bit_count("varying") > max_distance)
            )
            .select(
                "bucket",
                "size",
                _round_robin_masks(F.col("varying"), max_distance + 1).alias("masks"),
            )
        )
        if not oversized_count:
            return reduce(DataFrame.unionByName, finalized_entries, entries)
        with_masks = lookup_join(entries, oversized, "bucket", "size")
        finalized_entries.append(
            with_masks.filter("masks IS NULL").select(entries.columns)
        )
        entries = scratch.store(
            with_masks.withColumn("bucket", F.explode(sub_buckets)).select(
                entries.columns
            )
        )


def _spanning_links(first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a spanning forest that links each node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([first, second]), return_inverse=True)
    parents = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"first": nodes[parents[is_child]], "second": nodes[is_child]}
    )


def _verify_candidates(
    buckets: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    pair_counts = (
        buckets["filed"].value_lengths().to_numpy()
        * buckets["probing"].value_lengths().to_numpy()
    )
    for chunk in iter_chunks(lengths_to_offsets(pair_counts), ROWS_PER_BATCH):
        probes = buckets["probing"][chunk]
        candidates = buckets["filed"][chunk].take(probes.value_parent_indices())
        first = candidates.flatten().to_numpy()
        second = np.repeat(
            probes.flatten().to_numpy(), candidates.value_lengths().to_numpy()
        )
        is_match = (first < second) & (
            np.bitwise_count((first ^ second).view(np.uint64)) <= max_distance
        )
        yield _spanning_links(first[is_match], second[is_match])


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    num_parts: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return (``first``, ``second``) edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct, non-null ``fingerprint`` values. The result reads from
    ``scratch``.
    """
    if not 0 <= max_distance < BITS or not 1 <= num_parts <= BITS:
        raise ValueError("the distance and the number of parts must fit 64 bits")
    ship_library(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint")
    num_fingerprints = fingerprints.count()
    parts = _measure_parts(fingerprints, num_fingerprints, num_parts, max_distance)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _bucket_entries(
                batch["fingerprint"].to_numpy(), parts, num_fingerprints
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verify_candidates(batch, max_distance)

    index_keys = F.array(
        *(F.col("fingerprint").bitwiseAND(_mask(part.bits)) for part in parts)
    )
    bucket_counts = scratch.store(
        fingerprints.select(F.explode(index_keys).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    entries = fingerprints.mapInArrow(
        assign_buckets, "bucket long, fingerprint long, filed boolean, probing boolean"
    )
    matched_entries = scratch.store(
        lookup_join(entries, bucket_counts, "bucket", "count")
        .filter("count IS NOT NULL")
        .drop("count")
    )
    agg_exprs = (
        F.collect_list(F.when(F.col(flag), F.col("fingerprint"))).alias(flag)
        for flag in ("filed", "probing")
    )
    return (
        _split_oversized_buckets(matched_entries, max_distance, bucket_size, scratch)
        .groupBy("bucket")
        .agg(*agg_exprs, F.count("*").alias("size"))
        .filter("size > 1")
        .mapInArrow(verify, "first long, second long")
    )
