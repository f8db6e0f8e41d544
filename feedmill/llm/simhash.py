"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedmill.functions.columns import ColumnLike, unique_column_names
from feedmill.llm.corpus import min_version_key, or_empty_string, text_version
from feedmill.llm.pigeonhole import BITS, unpack_bits, hamming_links
from feedmill.llm.workers import ship_library
from feedmill.operators.contraction import connected_components
from feedmill.operators.joins import lookup_join
from feedmill.sources.scratch import Scratch, materialize

SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_votes += 2 * unpack_bits(batch).sum(axis=0, dtype=np.uint16).astype(
            np.int64
        ) - len(batch)
    return np.packbits(bit_votes > 0, bitorder="little").tobytes()


def fingerprint(text: ColumnLike, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as the bitwise majority of the word shingles' XXH64 hashes. Tied bits are 0.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle. Null texts
    and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_library(SparkSession.active())

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts),
                "<i8",
            )
        )

    return simhash(or_empty_string(text).cast("binary"))


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint``, its ``documents`` count and its group's canonical version, ``leader``.

    Fingerprints are deduplicated before comparison, so exact duplicates cost no more to compare than a single text.
    """
    with Scratch(fingerprints_df.sparkSession, "simhash") as scratch:
        aggregated_df = fingerprints_df.groupBy("fingerprint").agg(
            F.count("*").alias("documents"), min_version_key("version").alias("own")
        )
        distinct_df = scratch.store(aggregated_df)
        components_df = connected_components(
            hamming_links(distinct_df, max_distance, scratch)
        )
        joined_df = scratch.store(
            distinct_df.join(
                components_df, F.col("fingerprint") == F.col("node"), "left"
            )
        )
        singletons_df = joined_df.filter("group IS NULL")
        clustered_df = joined_df.filter("group IS NOT NULL")
        canonical_df = scratch.store(
            clustered_df.groupBy("group", "size").agg(F.min("own").alias("own"))
        )
        resolved_df = singletons_df.unionByName(
            lookup_join(clustered_df, canonical_df, "group", "size")
        )
        return materialize(
            resolved_df.selectExpr("fingerprint", "documents", "own.version AS leader")
        )


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        text_version().alias("version"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of the graph linking fingerprints that differ in at most ``max_distance`` bits.

    Null and empty texts have fingerprint zero, so they share a group. Duplicate rows are preserved. A null id is
    grouped like any other, but ``component_id`` is null only if all ids in the group are. Other columns are dropped.
    """
    fingerprints_df = materialize(_fingerprints(docs, shingle_words))
    clustered_df = lookup_join(
        fingerprints_df,
        _cluster_fingerprints(fingerprints_df, max_distance),
        "fingerprint",
        "documents",
    )
    return clustered_df.select(
        "version.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`near_duplicate_groups` group, preserving all columns."""
    # Use the same string key for deduplication and the join so that texts are shuffled only once.
    (join_key,) = unique_column_names(docs, "version")
    canonical_df = _cluster_fingerprints(
        _fingerprints(docs, shingle_words), max_distance
    ).select(F.to_json("leader").alias(join_key))
    versions_df = docs.withColumn(join_key, F.to_json(text_version())).dropDuplicates(
        [join_key]
    )
    return versions_df.join(canonical_df.distinct(), join_key, "left_semi").drop(
        join_key
    )
