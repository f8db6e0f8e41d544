"""Run the corpus operators on a dataset directory with production settings and return per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.columns import or_zero
from feedmill.llm import (
    boilerplate,
    mixing,
    packing,
    quality,
    search,
    secrets,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from feedmill.llm.corpus import (
    or_empty_string,
    read_documents,
    read_embeddings,
    read_labels,
)
from feedmill.llm.tokenizing import Vocabulary
from feedmill.sources.scratch import Scratch

MIX = {"weights": (5, 2, 1), "total_share": 1.5, "max_repeats": 2}
NEAR_DUPLICATES = {"shingle_words": 3, "max_distance": 3}
BOILERPLATE_SITES = 5
END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_CAPACITY = 1024
EXPORT_TOKENIZER = "word_bpe_49k.json"
SHARDS = 8
VECTOR_SCALE = 1024
QUERY_STRIDE = 100
NEIGHBOURS = 10
FOLDS = 5


def _output_folder(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared scratch directory. The path is deleted when the application exits."""
    scratch = Scratch(spark, label)
    scratch.remove_at_exit()
    return f"{scratch.path}/{label}"


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, along with its source's size and target."""
    exploded = mixing.explode_copies(
        mixing.allocate_copies(read_documents(spark, data_dir), **MIX)
    )
    sampled_words = (F.col("size") * F.count("copy")).alias("taken")
    return exploded.groupBy("doc_id", "size", "source_size", "target").agg(
        sampled_words, F.count("copy").alias("copies")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_documents(spark, data_dir)
    return secrets.find_secrets(docs, secrets.train_secret_tagger(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secrets.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def remove_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources from each document's text."""
    cleaned = boilerplate.remove_boilerplate(
        read_documents(spark, data_dir), BOILERPLATE_SITES
    )
    return cleaned.select("doc_id", "text", "removed_lines")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours by inner product for every hundredth embedding, excluding self-matches."""
    vectors = read_embeddings(spark, data_dir).withColumn(
        "vector", search.quantize("embedding", VECTOR_SCALE)
    )
    return search.top_k_by_inner_product(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, data_dir), **NEAR_DUPLICATES
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and the rules learned from the labels."""
    docs = read_documents(spark, data_dir)
    evaluated = quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, read_labels(spark, data_dir))
    )
    return evaluated.select(
        "doc_id", *quality.REPORTED_COUNTS, "base_failed", "kept", "failed_rule"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of five folds held out."""
    is_holdout = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    docs = read_documents(spark, data_dir)
    model = toxicity.train_toxicity(
        docs, read_labels(spark, data_dir).filter(~is_holdout)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece's position, token ids and token checksum."""
    pieces = packing.pack_documents(
        docs, Vocabulary.load(PACKING_TOKENIZER, END_ID), SEQUENCE_CAPACITY
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read_documents(spark, data_dir)).drop("ids")


def export_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back and return a summary of each document."""
    output_dir = _output_folder(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        Vocabulary.load(EXPORT_TOKENIZER, END_ID),
    )
    exported = token_files.read_token_files(spark, output_dir)
    return exported.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards and return each document's shard and slot, plus its shard if one more were added."""
    sharded = sharding.write_shards(
        read_documents(spark, data_dir), _output_folder(spark, "shards"), SHARDS
    )
    return sharded.select(
        "doc_id",
        (or_zero(F.octet_length("text")).cast("long") + 1).alias("size"),
        F.crc32(or_empty_string("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )
