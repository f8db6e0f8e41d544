"""Test skew-resistant operators against brute-force implementations on inputs dominated by one hot key."""

import random
import statistics
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from feedmill.operators import joins
from feedmill.operators.joins import left_join_on_array, skew_join
from feedmill.operators.medians import compute_median_bounds
from feedmill.operators.pairs import find_frequent_pairs
from feedmill.operators.reshape import conform_to_schema, flatten
from feedmill.operators.sequences import RANGE_COLUMN, add_row_number, with_order_range
from feedmill.schemas import BIGINT, STRING, record
from tests.support.results import get_query_plan, settings, collect_sorted, values
from tests.support.rows import make_df_from_tuples


def test_order_ranges_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(8000).selectExpr(
        "if(id % 2 = 0, id, id * id * id) AS position"
    )
    ranges_df = with_order_range(skewed_df, "position", ranges=8)
    assert all(
        850 < size < 1150
        for size in values(ranges_df.groupBy(RANGE_COLUMN).count(), "count")
    )
    range_ids = [range_id for _, range_id in collect_sorted(ranges_df)]
    assert range_ids == sorted(range_ids)


def test_row_numbers_are_consecutive_across_ranges(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), position)
        for position in rng.sample(range(-(10**17), 10**17), 500)
    ]
    by_key = groupby(sorted(rows), key=lambda row: row[0])
    expected = [
        (*row, row_number)
        for _, group in by_key
        for row_number, row in enumerate(group, start=1)
    ]
    assert (
        collect_sorted(
            add_row_number(
                make_df_from_tuples(spark, "key string, position bigint", rows),
                "key",
                "position",
                "n",
            )
        )
        == expected
    )


def test_median_bounds_are_exact(spark):
    rng = random.Random(2)
    histogram = [
        ("single", 5, 1),
        ("apart", -(2**63), 3),
        ("apart", 2**63 - 1, 3),
        ("zeros", 0, 9),
        ("zeros", 7, 8),
    ]
    histogram += [
        ("dense", 10**9 + rng.randrange(50), rng.randint(1, 4)) for _ in range(200)
    ]
    histogram += [("wide", rng.randint(-(10**6), 10**6), 1) for _ in range(200)]
    values_by_group = {}
    for group, value, weight in histogram:
        values_by_group.setdefault(group, []).extend([value] * weight)

    result_df = compute_median_bounds(
        make_df_from_tuples(spark, "name string, value bigint, n bigint", histogram),
        ["name"],
        "value",
        "n",
    )
    assert collect_sorted(result_df) == sorted(
        (
            group,
            statistics.median_low(group_values),
            statistics.median_high(group_values),
        )
        for group, group_values in values_by_group.items()
    )


@pytest.mark.parametrize("min_count", [1, 2, 3, 5])
def test_frequent_pairs_are_exact_for_short_long_and_duplicate_arrays(spark, min_count):
    rng = random.Random(min_count)
    items = [f"i{i}" for i in range(60)]
    itemsets = [
        rng.sample(items, rng.choice([0, 1, 2, 3, 4, 4, 5, 9, 25])) for _ in range(40)
    ]
    itemsets += [
        itemsets[-1][::-1],
        items[:30],
        items[:30],
        items[20:45],
        items[20:45],
        items[20:45],
        items,
    ]
    pair_counts = Counter(
        pair for itemset in itemsets for pair in combinations(sorted(itemset), 2)
    )

    df = make_df_from_tuples(
        spark, "items array<string>", [(itemset,) for itemset in [*itemsets, None]]
    )
    result_df = find_frequent_pairs(df, "items", min_count, tile_size=4)
    assert collect_sorted(result_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_count
    )


def test_frequent_pairs_count_large_arrays_without_enumerating_all_pairs(spark):
    large_arrays_df = spark.range(2).selectExpr(
        "transform(sequence(0, 60000 + id), n -> string(n)) AS items"
    )
    small_arrays_df = make_df_from_tuples(
        spark, "items array<string>", [(["7", "60000"],), (["7", "60001"],)]
    )
    assert collect_sorted(
        find_frequent_pairs(large_arrays_df.union(small_arrays_df), "items", 3)
    ) == [("60000", "7", 3)]


@pytest.mark.parametrize(
    ("how", "keys"), [("inner", 9_000), ("left", 20_001), ("left_anti", 11_001)]
)
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how, keys):
    ids_df = spark.range(30_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id < 10000, 0, id - 9999) AS key", "md5(string(id)) AS x"
    )
    lookup_df = spark.range(18_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        result_df = (
            skew_join(skewed_df, lookup_df, ["key"], how)
            .groupBy("key")
            .agg(F.max(F.struct("*")))
        )
        assert len(result_df.collect()) == keys
    assert "skew=true" in get_query_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key_without_aqe(spark, how):
    skewed_df = spark.range(8000).selectExpr(
        "CASE WHEN id < 6000 THEN 0 WHEN id < 7900 THEN id % 50 END AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id DIV 2 AS key", "id AS value")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        actual = collect_sorted(
            joins.salted_join(skewed_df, lookup_df, "key", "id", how).selectExpr(
                "*", "spark_partition_id()"
            )
        )
    assert [row[:-1] for row in actual] == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 3
    )


def test_left_join_on_array_null_pads_only_unmatched_rows(spark):
    key_arrays = [["a", "a", "x"], ["x", None, "y"], ["b", "a"], [], None]
    df = make_df_from_tuples(spark, "id int, keys array<string>", enumerate(key_arrays))
    lookup_df = make_df_from_tuples(
        spark, "key string, value int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    actual = collect_sorted(
        left_join_on_array(df, "keys", lookup_df, "key"), "id", "value"
    )
    assert actual == [
        (0, 1),
        (0, 2),
        (1, None),
        (2, 1),
        (2, 2),
        (2, 3),
        (3, None),
        (4, None),
    ]


def test_flatten_and_conform_to_schema(spark):
    nested_df = make_df_from_tuples(
        spark,
        "a struct<b: struct<c: int>, d: array<int>>",
        [({"b": {"c": 1}, "d": [2]},), (None,)],
    )
    assert flatten(nested_df).columns == ["a_b_c", "a_d"]
    conformed_df = conform_to_schema(
        flatten(nested_df), record(absent=STRING, a_b_c=BIGINT)
    )
    assert conformed_df.dtypes == [("absent", "string"), ("a_b_c", "bigint")]
    assert collect_sorted(conformed_df) == [(None, None), (None, 1)]


@pytest.mark.parametrize("heavy_keys", [0, 2, 1000])
def test_lookup_join_matches_keys_of_any_frequency_and_distributes_hot_keys(
    spark, monkeypatch, heavy_keys
):
    monkeypatch.setattr(joins, "HEAVY_KEYS", heavy_keys)
    skewed_df = spark.range(4000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 100) AS key"
    )
    lookup_df = skewed_df.filter("key IS DISTINCT FROM 1").groupBy("key").count()
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        actual = collect_sorted(
            joins.lookup_join(skewed_df, lookup_df, "key", "count").selectExpr(
                "*", "spark_partition_id()"
            )
        )
    assert [count for _, _, count, _ in actual] == [
        {None: 2000, 1: None}.get(key, 40) for _, key, _, _ in actual
    ]
    assert len(actual) == 4000
    assert (
        len({partition_id for _, key, _, partition_id in actual if key is None}) > 1
    ) == (heavy_keys > 0)
