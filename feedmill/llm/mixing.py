"""Mix corpus sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import or_zero, unique_column_names
from feedmill.llm.corpus import word_count
from feedmill.operators.joins import lookup_join
from feedmill.operators.sequences import add_row_number_by_block
from feedmill.sources.scratch import Scratch, materialize

# Weights keyed by source name, or a sequence assigned round-robin to sources in code point order (nulls last).
Weights = Mapping[str | None, float] | Sequence[float]


def _with_weights(sources: DataFrame, weights: Weights, scratch: Scratch) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    order = F.asc_nulls_last("source")
    partitioned = scratch.store(
        sources.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    numbered = add_row_number_by_block(partitioned, [], ["range"], order, "position")
    return numbered.select(
        *sources.columns,
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight")
    )


def _size_per_weight(sources: DataFrame, budget: float, size_cap: Column) -> float:
    """Find the scale at which the targets, ``min(size_cap, scale * weight)``, exhaust the budget or are all capped.

    Each iteration redistributes the excess from capped sources. It runs as a single aggregation, so the sources are
    never collected to the driver.
    """
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = size_cap <= scale * F.col("weight")
        capped_count, capped_size, uncapped_weight = (
            sources.filter("weight > 0")
            .agg(
                F.count_if(is_capped),
                or_zero(F.sum(F.when(is_capped, size_cap))),
                F.sum(F.when(~is_capped, F.col("weight"))),
            )
            .first()
        )
        if capped_count == prev_capped_count or not uncapped_weight:
            return scale
        scale = max(scale, (budget - capped_size) / uncapped_weight)
        prev_capped_count = capped_count


def source_targets(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: float,
    size: Column,
) -> DataFrame:
    """Compute ``source_documents``, ``source_size``, the ``target`` size and the sampling ``rate`` per ``source``."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_repeats) < 0:
        raise ValueError(
            "give at least one weight; weights, total_share and max_repeats must not be negative"
        )
    totals = docs.groupBy("source").agg(
        F.count("*").alias("source_documents"),
        or_zero(F.sum(size)).alias("source_size"),
    )
    size_cap = float(max_repeats) * F.col("source_size")
    with Scratch(docs.sparkSession, "mix") as scratch:
        totals, (corpus_size,) = scratch.store_measured(
            totals, or_zero(F.sum("source_size"))
        )
        sources = scratch.store(_with_weights(totals, weights, scratch))
        target = F.least(
            size_cap,
            _size_per_weight(sources, total_share * corpus_size, size_cap)
            * F.col("weight"),
        )
        rate = F.least(
            or_zero(F.try_divide(target, F.col("source_size"))),
            F.lit(float(max_repeats)),
        )
        return materialize(
            sources.withColumns({"target": target, "rate": rate})
            .drop("weight")
            .hint("rebalance")
        )


def allocate_copies(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, the :func:`source_targets` columns and the number of ``copies`` to each document.

    A budget of ``total_share`` times the corpus size is split across sources by weight. Each source is capped at
    ``max_repeats`` times its own size, and the excess is redistributed to the others. A document gets ``floor(rate)``
    copies, plus one if a random value seeded by its id is below the fractional part of the rate, so results are
    deterministic regardless of partitioning. ``size`` defaults to the word count.

    A null text or size counts as 0, and a null source is treated as its own source. Sources with size 0 or no weight
    get no copies. Duplicate rows are counted separately and get the same random value. Documents with a null id are
    seeded by their text.
    """
    size = word_count("text") if size is None else or_zero(size).cast("long")
    targets = source_targets(docs, weights, total_share, max_repeats, size)
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    (rand_col,) = unique_column_names(docs, "draw")
    with_rand = docs.withColumns(
        {"size": size, rand_col: F.shiftrightunsigned(doc_hash, 11) / float(1 << 53)}
    )
    copies = F.floor("rate") + (F.col(rand_col) < F.col("rate") % 1).cast("int")
    return (
        lookup_join(with_rand, targets, "source", "source_documents")
        .withColumn("copies", copies)
        .drop(rand_col)
    )


def explode_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a zero-based ``copy`` index. Zero-copy rows are kept with a null index."""
    copy_indices = F.sequence(F.lit(0), F.col("copies").cast("int") - 1)
    return docs.withColumn(
        "copy", F.explode_outer(F.when(F.col("copies") > 0, copy_indices))
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed corpus, with one row per copy. Arguments are forwarded to :func:`allocate_copies`."""
    return explode_copies(allocate_copies(docs, weights, **options)).filter(
        F.col("copy").isNotNull()
    )
