"""Tests for sharding with jump consistent hashing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedmill.llm import queries, sharding
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    read_table_rows,
)
from tests.support.results import settings, collect_sorted

KEYS = np.random.default_rng(5).integers(2**64, size=20_000, dtype=np.uint64)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 8, 1000])
def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(shards):
    before = sharding.jump_hash(KEYS, shards)
    after = sharding.jump_hash(KEYS, shards + 1)
    assert before[:500].tolist() == [
        reference_jump_hash(key, shards) for key in KEYS[:500].tolist()
    ]
    assert set(after[before != after]) == {shards}
    assert np.mean(before != after) == pytest.approx(1 / (shards + 1), abs=0.01)


def test_sample_corpus_shards_are_complete_and_balanced(spark, sample_dir):
    rows = queries.shard_documents(spark, sample_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(sample_dir, "documents")
    }
    assert sorted(row[:4] for row in rows) == sorted(
        (n, len(t) + 1, zlib.crc32(t), "key") for n, t in texts.items()
    )
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert Counter(row.shard for row in rows) == pytest.approx(
        dict.fromkeys(range(8), len(rows) / 8), rel=0.3
    )
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])


def test_hot_key_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, id % 50) AS source"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        written_df = sharding.write_shards(
            docs_df, str(tmp_path / "shards"), 4, key="source"
        )
    columns = ("doc_id", "shard", "slot")
    assert collect_sorted(written_df, *columns) == collect_sorted(
        sharding.assign_shards(docs_df.repartition(3), 4, "source"), *columns
    )
    ((hot_shard,),) = collect_sorted(
        written_df.filter("source IS NULL").select("shard").distinct()
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in (tmp_path / f"shards/shard={hot_shard}").glob("*.parquet")
    ]
    assert len(slots_per_file) > 2
    assert sum(sorted(slots_per_file), []) == list(range(sum(map(len, slots_per_file))))


def test_assigns_slot_to_every_edge_case_row(awkward):
    assigned_df = sharding.assign_shards(awkward, 3)
    assert Counter(collect_sorted(assigned_df, "doc_id", "text", "source")) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert len(set(collect_sorted(assigned_df, "doc_id", "shard"))) == len(
        {doc_id for doc_id, *_ in EDGE_CASE_DOCUMENTS}
    )
    assert_contiguous_slots(collect_sorted(assigned_df, "shard", "slot"))
    assert_other_columns_preserved(assigned_df, "Shard", "slot")


def test_handles_empty_input_and_rejects_zero_shards(nothing, tmp_path):
    assert sharding.write_shards(nothing, str(tmp_path / "none"), 8).collect() == []
    with pytest.raises(ValueError):
        sharding.assign_shards(nothing, 0)
