"""Tests for SimHash fingerprinting and near-duplicate detection."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from feedmill.llm import pigeonhole, queries, simhash
from feedmill.sources.scratch import Scratch
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    read_table_rows,
    split_words,
)
from tests.support.results import get_query_plan, settings, collect_sorted
from tests.support.rows import make_df_from_tuples


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int):
    pairs = itertools.combinations(fingerprints, 2)
    return (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )


def test_sample_corpus_near_duplicates_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    }
    group_ids = label_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted(queries.near_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "parts", "bucket_size"), [(3, 3, 200), (4, 2, 1024), (1, 4, 1024)]
)
def test_hamming_link_components_match_brute_force_on_dense_clusters_and_chains(
    spark, distance, parts, bucket_size
):
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centre = rng.getrandbits(64)
    fingerprints = {
        flip_bits(centre, rng.randrange(9), range(0, 64, 3)) for _ in range(700)
    }
    fingerprints |= set(
        itertools.accumulate(
            (rng.randint(1, distance + 1) for _ in range(400)), flip_bits, initial=0
        )
    )
    signed = {value - 2**63: value - 2**63 for value in fingerprints}
    with Scratch(spark, "test") as scratch:
        fingerprints_df = scratch.store(
            make_df_from_tuples(
                spark, "fingerprint long", [(value,) for value in signed]
            )
        )
        edges = collect_sorted(
            pigeonhole.hamming_links(
                fingerprints_df, distance, scratch, parts, bucket_size
            )
        )
    assert label_connected_components(signed, edges) == label_connected_components(
        signed, find_near_duplicate_pairs(signed, distance)
    )


def test_allocate_thresholds_picks_lowest_cost_valid_allocation():
    costs = np.cumsum(
        np.random.default_rng(1).exponential(size=(3, 50, 5)) ** 3, axis=2
    )
    thresholds = pigeonhole.allocate_thresholds(list(costs))
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=3)
        if sum(allocation) == 4
    ]
    for row, chosen in enumerate(thresholds):
        assert tuple(chosen + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), row, allocation].sum(),
        )


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(1).integers(2, size=(2000, 64)).astype(float)
    bits[:, 1::4] = bits[:, [1]]
    bit_groups = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(np.concatenate(bit_groups)) == list(range(64))
    assert list(range(1, 64, 4)) in map(sorted, bit_groups)


def test_all_edge_case_rows_are_grouped_and_texts_without_words_share_a_group(awkward):
    groups = collect_sorted(simhash.near_duplicate_groups(awkward))
    expected = [
        (doc_id, reference_simhash(text), doc_id if split_words(text) else 1)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_group_and_shuffles_text_once(
    spark, awkward
):
    deduplicated_df = simhash.drop_near_duplicates(awkward)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(deduplicated_df)
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*(?:text|valueSet)#.*\nArguments: hashpartitioning",
                plan,
            )
        )
        == 1
    )
    expected = {
        (doc_id, text)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
        if split_words(text) or doc_id == 1
    }
    assert Counter(collect_sorted(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )
    assert_other_columns_preserved(deduplicated_df)


def test_empty_input_produces_no_groups(nothing):
    assert simhash.near_duplicate_groups(nothing).collect() == []
