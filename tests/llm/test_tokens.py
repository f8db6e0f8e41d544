"""Tests for tokenization, sequence packing and token files."""

import itertools
import random
import shutil
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models

from feedmill.llm import packing, queries, token_files, tokenizing
from feedmill.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    encode_with_reference_tokenizer,
    read_table_rows,
)
from tests.support.results import collect_sorted


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def split_into_chunks(
    doc_id: int | None, ids: list[int], max_length: int
) -> list[tuple]:
    bounds = sorted({0, *range(len(ids), 0, -max_length)})
    return [
        (doc_id, n, a, b - a, serialize_token_ids(ids[a:b]))
        for n, (a, b) in enumerate(itertools.pairwise(bounds))
    ]


def get_sequence_lengths(chunks: list) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.EXPORT_TOKENIZER])
@pytest.mark.parametrize("memo_bytes", [tokenizing.MEMO_BYTES, 0])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name, memo_bytes):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", memo_bytes)
    whitespace = " \t\n\r\x0b\x0c\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000"
    fragments = [
        *whitespace,
        *"   ..,,'aZs9à\u0301Σİ世\U0001f600\0",
        "'ll",
        "the",
        "<|endoftext|>",
        "<| |>",
        "<|",
    ]
    rng = random.Random(memo_bytes)
    vocabulary = Vocabulary.load(name, 2)
    for _ in range(3):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(25)))
                for _ in range(1500)
            ),
        ]
        ids, offsets = vocabulary.encode(pa.array(["skipped", *texts])[1:])
        assert [
            ids[a:b].tolist() for a, b in itertools.pairwise(offsets)
        ] == encode_with_reference_tokenizer(name, texts)
    assert tokenizing._get_encoder(vocabulary.definition).encode.__name__ == "_by_word"


def test_falls_back_to_full_text_encoding_when_tokens_cross_word_boundaries(tmp_path):
    token_to_id = {"e": 0, " ": 1, "e ": 70_000}
    Tokenizer(models.BPE(token_to_id, [("e", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    ids, _ = Vocabulary.load("spanning.json", 9, str(tmp_path)).encode(
        pa.array(["eee e"])
    )
    assert ids.tolist() == [0, 0, 70_000, 0, 9]


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.integers(1, 30), max_size=40))
def test_bin_packing_assigns_every_item_and_pairs_large_items_optimally(lengths):
    bins = packing.pack_lengths(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    loads = sorted(sum(lengths[item] for item in items) for items in bins)
    assert all(load <= 30 for load in loads)
    assert len(loads) < 2 or loads[0] + loads[1] > 30

    large_lengths = sorted(length for length in lengths if length > 10)
    min_bins = 0
    while large_lengths:
        longest = large_lengths.pop()
        min_bins = min_bins + 1
        large_lengths = (
            large_lengths[1:]
            if large_lengths and large_lengths[0] + longest <= 30
            else large_lengths
        )
    assert sum(any(lengths[item] > 10 for item in items) for items in bins) == min_bins


def test_small_items_use_best_fit_bin():
    assert packing.pack_lengths([50, 70, 40, 9, 25], 100) == [[1, 4], [0, 2, 3]]


def test_sample_corpus_packs_with_high_utilization(spark, tiny_dir):
    docs = read_table_rows(tiny_dir, "documents")
    chunks = queries.pack_sequences(spark, tiny_dir).collect()
    encoded = encode_with_reference_tokenizer(
        queries.PACKING_TOKENIZER, (doc["text"] for doc in docs)
    )
    expected = [
        chunk
        for doc, ids in zip(docs, encoded)
        for chunk in split_into_chunks(doc["doc_id"], ids, 1024)
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 1024
    assert np.mean(lengths) > 0.96 * 1024


def test_packs_all_edge_case_rows_across_multiple_pools(awkward):
    packed_df = packing.pack_documents(
        awkward, Vocabulary.load(queries.PACKING_TOKENIZER, 2), 64, pool_bytes=60_000
    )
    chunks = packed_df.collect()
    encoded = encode_with_reference_tokenizer(
        queries.PACKING_TOKENIZER, (text for _, text, _ in EDGE_CASE_DOCUMENTS)
    )
    expected = [
        chunk
        for (doc_id, *_), ids in zip(EDGE_CASE_DOCUMENTS, encoded)
        for chunk in split_into_chunks(doc_id, ids, 64)
    ]
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)
    assert max(get_sequence_lengths(chunks)) == 64
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) > 3

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_sample_corpus_round_trips_through_token_files(spark, tiny_dir):
    docs = sorted(read_table_rows(tiny_dir, "documents"), key=lambda doc: doc["doc_id"])
    encoded = encode_with_reference_tokenizer(
        queries.EXPORT_TOKENIZER, (doc["text"] for doc in docs)
    )
    starts = itertools.accumulate(map(len, encoded), initial=0)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for doc, start, ids in zip(docs, starts, encoded)
    ]
    assert collect_sorted(queries.export_tokens(spark, tiny_dir)) == expected


def test_edge_case_rows_round_trip_in_order_and_orphan_files_are_ignored(
    spark, awkward, tmp_path
):
    output_dir = tmp_path / "token files"
    vocabulary = Vocabulary.load(queries.EXPORT_TOKENIZER, 2)
    manifest = token_files.write_token_files(
        awkward, str(output_dir), vocabulary, sequence_length=16, shards=4
    ).collect()
    shutil.copy(
        output_dir / manifest[0].file,
        output_dir / "shard-000000-of-a-lost-executor.arrows",
    )

    starts, doc_ids, stored_ids = zip(
        *collect_sorted(
            token_files.read_token_files(spark, str(output_dir)),
            "start",
            "doc_id",
            "ids",
        )
    )
    encoded = encode_with_reference_tokenizer(
        queries.EXPORT_TOKENIZER, (text for _, text, _ in EDGE_CASE_DOCUMENTS)
    )
    assert Counter(zip(doc_ids, stored_ids)) == Counter(
        (row[0], serialize_token_ids(ids))
        for row, ids in zip(EDGE_CASE_DOCUMENTS, encoded)
    )
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(starts) == list(
        itertools.accumulate((len(ids) // 4 for ids in stored_ids[:-1]), initial=0)
    )
    assert sum(shard.documents for shard in manifest) == len(EDGE_CASE_DOCUMENTS)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(awkward, str(output_dir), vocabulary)


def test_token_file_count_scales_with_corpus_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TEXT_BYTES_PER_SHARD", 50_000)
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "repeat('word ', 174) AS text"
    )
    manifest_df = token_files.write_token_files(
        docs_df, str(tmp_path / "many"), Vocabulary.load(queries.EXPORT_TOKENIZER, 2)
    )
    doc_counts = [shard.documents for shard in manifest_df.collect()]
    assert (len(doc_counts), sum(doc_counts)) == (20, 1000)
    assert max(doc_counts) <= 60


@pytest.mark.parametrize("length", [1, 4, 7, 500])
def test_documents_span_batches_and_sequence_reads_are_zero_copy(tmp_path, length):
    offsets = np.cumsum([0, 1, 3, 40, 1, 1, 2, 8, 30, 5])
    ids = np.arange(offsets[-1], dtype="<u2")
    encoded = (
        (pa.array([n]), ids[a:b], np.array([0, b - a]))
        for n, (a, b) in enumerate(itertools.pairwise(offsets))
    )
    (manifest_entry,) = token_files._write_shard(
        token_files._pack_sequences(encoded, length, ids.dtype), str(tmp_path), 0
    )
    shard_path = str(tmp_path / manifest_entry["file"][0].as_py())
    documents = pa.Table.from_batches(
        token_files._read_documents(shard_path, 100)
    ).to_pydict()
    assert documents["start"] == list(100 + offsets[:-1])
    assert documents["ids"] == [
        serialize_token_ids(ids[a:b]) for a, b in itertools.pairwise(offsets)
    ]

    allocated_before = pa.total_allocated_bytes()
    shard = token_files.TokenShard(shard_path)
    sequences = [shard[i] for i in range(len(shard))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {len(sequence) for sequence, _ in sequences} == {length}
    assert [
        token for sequence, mask in sequences for token in sequence[mask.to_pylist()]
    ] == list(ids)


def test_empty_input_produces_no_chunks_or_token_files(spark, nothing, tmp_path):
    vocabulary = Vocabulary.load(queries.PACKING_TOKENIZER, 2)
    assert packing.pack_documents(nothing, vocabulary).collect() == []
    assert (
        token_files.write_token_files(
            nothing, str(tmp_path / "none"), vocabulary
        ).collect()
        == []
    )
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []
