"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map for zero-copy reads.

A token directory contains one ``.arrows`` file per shard and a Parquet ``manifest`` listing them in order. Each row of
a file is one sequence: ``input_ids`` and ``attention_mask`` as fixed-size lists, plus the ``doc_ids`` and
``doc_starts`` of the documents that start in it. Documents are packed across sequence boundaries, so only the last
sequence of a shard is padded.

Each task attempt writes to a unique file name, and a file becomes visible to readers only after Spark commits its
manifest row. Orphaned files from a lost executor are therefore never read.
"""

import itertools
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.llm.corpus import estimate_partition_count
from feedmill.llm.tokenizing import Vocabulary
from feedmill.llm.workers import to_binary_array, ship_library
from feedmill.operators.execution import get_shuffle_partitions
from feedmill.sources.files import Location
from feedmill.sources.scratch import Scratch

SHARD_STATS_SCHEMA = (
    "shard int, file string, documents long, tokens long, sequences long"
)
MANIFEST_SCHEMA = f"{SHARD_STATS_SCHEMA}, first_token long, first_sequence long"
TEXT_BYTES_PER_SHARD = 256 << 20

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and path. Locally mounted files are memory-mapped."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    num_sequences = -(-len(ids) // length)
    padded = np.pad(ids, (0, num_sequences * length - len(ids)))
    list_offsets = np.searchsorted(
        starts, np.arange(num_sequences + 1) * length
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_starts": pa.ListArray.from_arrays(
                list_offsets, (starts % length).astype(np.int32)
            ),
        }
    )


def _pack_sequences(
    batches: Iterator[EncodedBatch], length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of token ids into fixed-length sequences, carrying the remainder over to the next batch."""
    ids = np.empty(0, id_type)
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    for new_doc_ids, new_ids, offsets in batches:
        starts = np.concatenate([starts, len(ids) + offsets[:-1]])
        ids = np.concatenate([ids, new_ids])
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        if num_tokens := len(ids) - len(ids) % length:
            num_docs = int(np.searchsorted(starts, num_tokens))
            yield _build_sequence_batch(
                ids[:num_tokens], doc_ids[:num_docs], starts[:num_docs], length
            )
            ids = ids[num_tokens:]
            doc_ids = doc_ids[num_docs:]
            starts = starts[num_docs:] - num_tokens
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, starts, length)


def _write_shard(
    batches: Iterator[pa.RecordBatch], output_dir: str, shard: int
) -> Iterator[pa.RecordBatch]:
    """Write a shard file and yield its manifest row. Empty shards are skipped."""
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrows"
    filesystem, path = _resolve_filesystem(f"{output_dir}/{file_name}")
    totals = np.zeros(3, np.int64)
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in itertools.chain([first_batch], batches):
            writer.write_batch(batch)
            totals += (
                len(batch["doc_ids"].flatten()),
                batch["attention_mask"].values.true_count,
                len(batch),
            )
    counts = dict(zip(("documents", "tokens", "sequences"), totals[:, None]))
    yield pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "file": [file_name], **counts}
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shards: int | None = None,
) -> DataFrame:
    """Write tokenized documents in ascending ``doc_id`` order to the new directory ``path``, and return the manifest.

    Each document is encoded in full and followed by the vocabulary's end token, using 16-bit ids if the vocabulary
    fits. At most ``shards`` files are written: by default one per ``TEXT_BYTES_PER_SHARD`` or one per shuffle
    partition, whichever gives more. Executors write through Arrow filesystems, so ``path`` can be on a shared mount,
    HDFS or an object store.

    A null or empty text is encoded as just the end token. Null document ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are dropped. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Location(spark, path)
    if sequence_length < 1:
        raise ValueError("the sequence length must be positive")
    if target.exists():
        raise FileExistsError(path)
    target.make_folder()
    output_dir = target.path
    shards = shards or max(
        estimate_partition_count(docs, TEXT_BYTES_PER_SHARD),
        get_shuffle_partitions(spark),
    )
    ship_library(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_sequences(
            vocabulary.encode_documents(batches), sequence_length, vocabulary.id_type
        )
        return _write_shard(sequences, output_dir, TaskContext.get().partitionId())

    def sum_preceding(count_col: str) -> Column:
        return F.sum(count_col).over(Window.orderBy("shard")) - F.col(count_col)

    sorted_df = (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
        )
        # Salt with the source partition id so that a heavily duplicated row can be spread across shards.
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(shards, "doc_id", "text_hash", "origin")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    with Scratch(spark, "token-files") as scratch:
        stats_df = scratch.store(
            sorted_df.mapInArrow(write_partition, SHARD_STATS_SCHEMA)
        )
        manifest_df = stats_df.withColumns(
            {
                "first_token": sum_preceding("tokens"),
                "first_sequence": sum_preceding("sequences"),
            }
        )
        manifest_df.write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard's file name, its document, token and sequence counts, and its token and sequence offsets."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _read_batches(file: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_file(path) as source:
        yield from pa.ipc.open_stream(source)


class TokenShard:
    """Random access to the sequences in a shard file. Opening a locally mounted file reads only its batch headers."""

    def __init__(self, file: str):
        self._table = pa.Table.from_batches(list(_read_batches(file)))

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask (false for padding) as zero-copy views of the file."""
        return (
            self._table["input_ids"][index].values.to_numpy(),
            self._table["attention_mask"][index].values,
        )


def _read_documents(file: str, first_token: int) -> Iterator[pa.RecordBatch]:
    """Yield the documents in a shard file, buffering the latest one until the next starts or the file ends."""
    ids, doc_ids, starts = (
        np.empty(0, "<u4"),
        pa.array([], pa.int64()),
        np.empty(0, np.int64),
    )

    def build_document_batch(offsets: np.ndarray) -> pa.RecordBatch:
        columns = [
            doc_ids[: len(offsets) - 1],
            first_token + offsets[:-1],
            to_binary_array(ids, offsets),
        ]
        return pa.record_batch(columns, ["doc_id", "start", "ids"])

    for batch in _read_batches(file):
        length = batch["input_ids"].type.list_size
        num_tokens = batch["attention_mask"].values.true_count
        rows = batch["doc_starts"].value_parent_indices().to_numpy()
        positions = batch["doc_starts"].flatten().to_numpy()
        starts = np.concatenate([starts, len(ids) + rows * length + positions])
        ids = np.concatenate([ids, batch["input_ids"].values.to_numpy()[:num_tokens]])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        yield build_document_batch(starts)
        consumed = int(starts[-1])
        ids, doc_ids, starts, first_token = (
            ids[consumed:],
            doc_ids[-1:],
            starts[-1:] - consumed,
            first_token + consumed,
        )
    yield build_document_batch(np.array([0, len(ids)]))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document: ``doc_id``, global token offset ``start``, and ``ids``.

    The ids are little-endian unsigned 32-bit integers and include the end token. Each file is read by one task.
    """
    ship_library(spark)
    input_dir = Location(spark, path).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_documents(
                    f"{input_dir}/{shard['file']}", shard["first_token"]
                )

    manifest_df = read_manifest(spark, path)
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )
