"""Corpus table readers and helpers shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike, or_zero

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
# Per-document overhead in a task, in bytes, excluding the text.
ROW_BYTES = 128


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``quality`` and ``toxic``, each 0 or 1, for a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def or_empty_string(text: ColumnLike) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: ColumnLike) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(or_empty_string(text), F.lit(WORD), 0)


def word_count(text: ColumnLike) -> Column:
    return F.size(words(text)).cast("long")


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Return how many partitions of about ``partition_bytes`` the documents need, at least one. Scans all texts."""
    (total_bytes,) = docs.agg(
        or_zero(F.sum(or_zero(F.octet_length("text")) + ROW_BYTES))
    ).first()
    return max(math.ceil(total_bytes / partition_bytes), 1)


def text_version() -> Column:
    """Return a key that identifies a document's text even when ids are null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def min_version_key(version_col: str) -> Column:
    """Aggregate to a sort key containing the :func:`text_version` with the smallest id. Null ids sort last."""
    return F.min(
        F.struct(F.col(version_col)["doc_id"].isNull().alias("nameless"), version_col)
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return exactly the columns of ``docs``, using temporary aliases to avoid collisions."""
    aliases = [
        name if name in ("doc_id", "text", "source") else f"other{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` labelled documents by id hash, as ``doc_id``, ``text`` and a boolean ``label``.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id resolve to 1, and multiple
    texts resolve to the lexicographically greatest.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label_col) == 1).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(or_empty_string("text")).alias("text"))
    )
