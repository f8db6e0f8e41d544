"""Exact co-occurrence counts for frequent item pairs in lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.operators.execution import get_shuffle_partitions
from feedmill.operators.ranking import top_k_per_group
from feedmill.sources.scratch import materialize

# Target number of items per tile, which limits how many pairs a task generates at a time.
TILE_SIZE = 64

_PAIR_COLUMNS = ["first", "second"]


def _explode_pairs(tiles: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return (
        tiles.select(F.explode(left_col).alias("first"), right_col, "weight")
        .select("first", F.explode(right_col).alias("second"), "weight")
        .filter("first < second")
    )


def _sum_pair_weights(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("weight").alias("weight"))


def _explode_memberships(long_lists: DataFrame) -> DataFrame:
    """Return one row per item of each distinct list, summing the weights of duplicate lists (e.g. from spam)."""
    distinct_lists = long_lists.groupBy(F.sort_array("items").alias("items")).agg(
        F.sum("weight").alias("weight")
    )
    keyed_lists = distinct_lists.withColumns(
        {"list": F.sha2(F.to_json("items"), 256), "length": F.array_size("items")}
    )
    return keyed_lists.select(
        "list", "length", "weight", F.explode("items").alias("item")
    )


def _select_deferred_memberships(memberships: DataFrame, min_count: int) -> DataFrame:
    """Select each item's memberships, longest list first, while their cumulative weight is below ``min_count``."""
    longest_first = (F.desc("length"), "list")
    longest = top_k_per_group(memberships, ["item"], min_count - 1, *longest_first)
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item").orderBy(*longest_first)
    )
    return (
        longest.withColumn("so_far", cumulative_weight)
        .filter(F.col("so_far") < min_count)
        .select("list", "item")
    )


def _generate_tiled_pairs(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs within long lists using a tiled self-join, which spreads each list's pairs across tasks."""
    tile_count = F.ceil(F.col("length") / tile_size)
    tile = F.pmod(F.xxhash64("item"), tile_count).alias("tile")
    tiles = memberships.groupBy("list", "length", "weight", tile).agg(
        F.collect_list("item").alias("items")
    )
    replicated = tiles.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), tile_count - 1))
    )
    repartitioned = replicated.repartition(
        get_shuffle_partitions(memberships.sparkSession), "list", "tile"
    )
    tile_pairs = repartitioned.join(
        tiles.select("list", "tile", F.col("items").alias("others")), ["list", "tile"]
    )
    return _explode_pairs(tile_pairs, "items", "others")


def _count_deferred_pairs(
    candidates: DataFrame, memberships: DataFrame, deferred: DataFrame
) -> DataFrame:
    """Return the occurrences of candidate pairs in lists where either item's membership was deferred."""

    def build_probes(deferred_col: str, other_col: str) -> DataFrame:
        lists = deferred.withColumnRenamed("item", deferred_col)
        return candidates.join(lists, deferred_col).select(
            *_PAIR_COLUMNS, "list", F.col(other_col).alias("item")
        )

    matches = (
        build_probes("first", "second")
        .unionByName(build_probes("second", "first"))
        .join(memberships, ["list", "item"])
    )
    return matches.select(*_PAIR_COLUMNS, "list", "weight").distinct().drop("list")


def find_frequent_pairs(
    df: DataFrame, items_col: str, min_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return item pairs (``first`` < ``second``) found in at least ``min_count`` lists, with the count as ``weight``.

    The lists must contain distinct, non-null items. Short lists are exploded into pairs directly. Long lists are
    pruned by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): a pair that occurs only in its items' deferred
    lists cannot reach ``min_count``, so deferred memberships generate no candidates and are only probed for
    candidates generated elsewhere.
    """
    lists = df.select(
        F.col(items_col).alias("items"), F.lit(1).cast("bigint").alias("weight")
    )
    is_long = F.array_size("items") > tile_size
    pairs = _explode_pairs(lists.filter(~is_long), "items", "items")
    if not lists.filter(is_long).isEmpty():
        memberships = materialize(_explode_memberships(lists.filter(is_long)))
        deferred = materialize(_select_deferred_memberships(memberships, min_count))
        tiled_pairs = _generate_tiled_pairs(
            memberships.join(deferred, ["list", "item"], "left_anti"), tile_size
        )
        candidates = materialize(_sum_pair_weights(pairs.unionByName(tiled_pairs)))
        pairs = candidates.unionByName(
            _count_deferred_pairs(candidates, memberships, deferred)
        )
    return _sum_pair_weights(pairs).filter(F.col("weight") >= min_count)
