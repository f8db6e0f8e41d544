"""Joins that stay parallel when the join key is skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.columns import size_or_zero, unique_column_names
from feedmill.operators.execution import is_small, get_shuffle_partitions

MAX_BROADCAST_KEYS = 500_000
HEAVY_KEYS = 10_000
SALTS_PER_TASK = 4


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split the hot keys of ``rows``.

    ``on`` lists shared columns, or maps columns of ``rows`` to those of ``lookup``. Spark splits a skewed join only if
    both sides come directly from a shuffle and the next step does not rely on the join's partitioning. A lookup that
    was just aggregated by the join key breaks the first condition, and a downstream grouping by it breaks the second.
    Adding the key's hash to the join keys gives the join a partitioning that no other operator can reuse.
    """
    left = rows.withColumn("_hash", F.xxhash64(*on))
    if not isinstance(on, Mapping):
        return left.join(
            lookup.withColumn("_hash", F.xxhash64(*on)), ["_hash", *on], how
        ).drop("_hash")
    right = lookup.withColumn("_lookup_hash", F.xxhash64(*on.values()))
    conditions = [
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in {"_hash": "_lookup_hash", **on}.items()
    ]
    return left.join(right, conditions, how).drop("_hash", "_lookup_hash")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join, salting the keys of ``rows`` with a hash of the ``salt_by`` column.

    A lookup row is replicated once per salt that occurs for its key, so a rare key costs one copy and a hot key costs
    ``SALTS_PER_TASK`` copies per task. This needs neither key counts nor AQE, but reads ``rows`` twice.
    """
    (salt_col,) = unique_column_names(rows, "salt")
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, salt_col], how).drop(salt_col)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, frequency: str
) -> DataFrame:
    """Left join to a materialized lookup of fixed-width values that includes the frequency of each ``key`` in ``rows``.

    The top ``HEAVY_KEYS`` entries by ``frequency`` are broadcast, and their rows are salted by input partition. Every
    other key has less than ``1 / HEAVY_KEYS`` of the rows, so no task is overloaded, with or without AQE. The lookup
    must have one row per key, and the join is null-safe. Lookup columns replace existing columns of the same name.
    """
    lookup_key, lookup_hash, row_hash, hot_col, cold_col = unique_column_names(
        rows, "key", "key_route", "route", "heavy", "light"
    )
    value_cols = [name for name in lookup.columns if name != key]
    keys_match = F.col(key).eqNullSafe(F.col(lookup_key))

    def pack_entries(table: DataFrame, name: str) -> DataFrame:
        return table.select(
            F.col(key).alias(lookup_key), F.struct(*value_cols).alias(name)
        )

    hot_entries = pack_entries(
        lookup.orderBy(F.desc(frequency), key).limit(HEAVY_KEYS), hot_col
    )
    all_entries = pack_entries(lookup, cold_col).withColumn(
        lookup_hash, F.xxhash64(lookup_key)
    )
    salt = F.when(F.col(hot_col).isNotNull(), F.spark_partition_id())
    return (
        rows.join(F.broadcast(hot_entries), keys_match, "left")
        .drop(lookup_key)
        .withColumn(row_hash, F.xxhash64(key, salt))
        .join(all_entries, keys_match & (F.col(row_hash) == F.col(lookup_hash)), "left")
        .withColumns({name: F.coalesce(hot_col, cold_col)[name] for name in value_cols})
        .drop(lookup_key, lookup_hash, row_hash, hot_col, cold_col)
    )


def prefilter_lookup(
    lookup: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``lookup``, keeping at least the rows whose ``on`` columns have a match in ``rows``.

    If the lookup is large and a count shows few keys, a broadcast semi-join filters it so that the downstream join or
    aggregation does not shuffle all of it. Otherwise the lookup is returned unchanged.
    """
    keys = rows.select(*on)
    if not is_small(lookup) and keys.count() <= MAX_BROADCAST_KEYS:
        return lookup.join(F.broadcast(keys), list(on), "left_semi")
    return lookup


def left_join_on_array(
    rows: DataFrame, array_col: str, lookup: DataFrame, key: str
) -> DataFrame:
    """Run ``rows LEFT JOIN lookup ON array_contains(rows.array_col, lookup.key)`` as an equi-join on distinct ``rows``.

    A row is padded with nulls only if none of its keys match. Rows without keys, usually the majority, skip the join.
    """
    has_keys = size_or_zero(array_col) > 0
    exploded = rows.filter(has_keys).select(
        "*", F.posexplode(F.array_distinct(array_col)).alias("_position", "_key")
    )
    row_has_match = F.count(key).over(Window.partitionBy(*rows.columns)) > 0
    joined = (
        skew_join(exploded, lookup, {"_key": key}, "left")
        .withColumn(
            "_keep",
            F.when(row_has_match, F.col(key).isNotNull()).otherwise(
                F.col("_position") == 0
            ),
        )
        .filter("_keep")
        .drop("_position", "_key", "_keep")
    )
    return joined.unionByName(rows.filter(~has_keys), allowMissingColumns=True)
