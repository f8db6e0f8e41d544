"""Remove boilerplate lines shared by many sites, such as menus, notices and licence lines.

Raw line frequency is a poor signal because a site may repeat its own content, so distinct sites are counted instead.
One HyperLogLog sketch per line estimates that count in a single aggregation with fixed-size state. Only lines whose
estimate is within the error margin of the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import size_or_zero, let, unique_column_names
from feedmill.llm.corpus import WHITE_SPACE, min_version_key, text_version
from feedmill.operators.joins import lookup_join
from feedmill.sources.scratch import Scratch, materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
MARGIN_STANDARD_ERRORS = 6


def _lines() -> Column:
    return F.split("text", "\n")


def _occurrences(docs: DataFrame, site: str) -> DataFrame:
    """Return one row per non-blank line, with its hash, site hash, text version and position."""
    lines = F.posexplode(_lines()).alias("position", "line")
    exploded = docs.select(
        text_version().alias("version"), F.xxhash64(site).alias("site"), "text"
    ).select("*", lines)
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    return (
        exploded.filter(trimmed != "")
        .withColumn("line", F.xxhash64(trimmed))
        .drop("text")
    )


def _frequent_line_occurrences(
    occurrences: DataFrame, min_sites: int, precision: int, scratch: Scratch
) -> DataFrame:
    """Return occurrences of lines found on at least ``min_sites`` sites, with each line's ``first`` text version."""
    error_margin = math.ceil(
        MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision))
    candidate_lines = scratch.store(
        occurrences.groupBy("line")
        .agg(
            F.count("*").alias("times"),
            estimate.alias("estimate"),
            min_version_key("version")["version"].alias("first"),
        )
        .filter(
            (F.col("times") >= min_sites)
            & (F.col("estimate") >= min_sites - error_margin)
        )
    )
    matches = scratch.store(
        lookup_join(occurrences, candidate_lines, "line", "times").filter(
            "estimate IS NOT NULL"
        )
    )
    false_positives = scratch.store(
        matches.filter(F.col("estimate") <= min_sites + error_margin)
        .groupBy("line", "times")
        .agg(F.count_distinct("site").alias("exact"))
        .filter(F.col("exact") < min_sites)
    )
    return lookup_join(matches, false_positives, "line", "times").filter(
        "exact IS NULL"
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site: str = "source",
    precision: int = 10,
    spare_first: bool = False,
) -> DataFrame:
    """Remove lines found on ``min_sites`` or more sites from every document and add a ``removed_lines`` count.

    Lines are split on ``\\n``, trimmed and compared by a 64-bit hash. The remaining lines keep their order and exact
    content. Each sketch has ``2 ** precision`` registers. The texts are shuffled at most once. With ``spare_first``,
    a line is kept in the text with the smallest id, so an article syndicated across many sites is not lost.

    Blank lines are always kept. Null text stays null, and boilerplate-only text becomes empty. A null site counts as
    one site. Rows with null or duplicate ids are each cleaned by their own text. Repeats within a site count once.
    """
    if min_sites < 2:
        raise ValueError("a shared line needs at least two sites")
    version_col, removed_col = unique_column_names(docs, "version", "cuts")
    with Scratch(docs.sparkSession, "boilerplate") as scratch:
        to_remove = _frequent_line_occurrences(
            scratch.store(_occurrences(docs, site)), min_sites, precision, scratch
        )
        if spare_first:
            to_remove = to_remove.filter(F.col("version") != F.col("first"))
        removals = materialize(
            to_remove.groupBy(F.col("version").alias(version_col)).agg(
                F.collect_set("position").alias(removed_col)
            )
        )

    def remove_lines(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_col
        )
        return F.array_join(
            F.transform(retained_positions, lambda position: lines[position]), "\n"
        )

    cleaned_text = F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
        let(_lines(), remove_lines)
    )
    return (
        docs.join(removals, text_version() == F.col(version_col), "left")
        .withColumns(
            {
                "text": cleaned_text,
                "removed_lines": size_or_zero(removed_col).cast("long"),
            }
        )
        .drop(version_col, removed_col)
    )
