"""Build packed training sequences from raw documents: filter, clean, deduplicate, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the dataset directory. All stages except the last
preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import boilerplate, mixing, quality, queries, simhash
from feedmill.llm.corpus import (
    WORD,
    apply_preserving_columns,
    read_documents,
    read_labels,
)
from feedmill.sources.scratch import Scratch, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the fixed or learned quality rules, including null and empty texts."""
    rules = quality.learn_quality_rules(docs, read_labels(spark, sf_dir))
    return apply_preserving_columns(
        docs, lambda df: quality.evaluate_quality(df, rules).filter("kept")
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate lines from all but their first document, and drop documents left without words.

    Null and empty texts pass through unchanged.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        cleaned = boilerplate.remove_boilerplate(
            df, queries.BOILERPLATE_SITES, spare_first=True
        )
        return cleaned.filter((F.col("removed_lines") == 0) | F.col("text").rlike(WORD))

    return apply_preserving_columns(docs, deduplicate_lines).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, **queries.NEAR_DUPLICATES)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Copies keep their ``doc_id``."""
    return apply_preserving_columns(
        docs, lambda df: mixing.mix_sources(df, **queries.MIX)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies and null texts, and return the packed chunks with ids and positions."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the dataset's documents, materializing each result to shared storage for the next stage."""
    docs = read_documents(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    with Scratch(spark, "pipeline") as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
