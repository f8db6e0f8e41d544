"""Tests that large loads minimize shuffles while keeping file counts low and avoiding task skew."""

import re

import pyarrow.parquet as pq
import pytest

from feedmill import schemas
from feedmill.ingest.landing import ARRIVALS, LandingWriter
from feedmill.operators import execution
from feedmill.operators.reshape import conform_to_schema
from feedmill.sources.tables import Table
from feedmill.warehouse import dimensions, facts, layout
from feedmill.warehouse.layout import Warehouse
from tests.support.results import list_data_files, get_query_plan, settings, values

NUM_TASKS = 4


@pytest.fixture(autouse=True)
def shuffles(monkeypatch) -> dict[str, int]:
    """Force large-input query plans and record the shuffle count of the latest write, keyed by table name."""
    shuffle_counts = {}
    original_insert = Table._insert

    def count_shuffles_and_insert(table, insert_mode, df, *args, **kwargs):
        shuffle_counts[table.spec.name] = len(
            re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE)
        )
        original_insert(table, insert_mode, df, *args, **kwargs)

    monkeypatch.setattr(execution, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(Table, "_insert", count_shuffles_and_insert)
    return shuffle_counts


def generate_landing_df(
    spark, num_rows: int, post="n", likes="0L", post_hour="0", arrival_day="0"
):
    """Generate landing rows from SQL expressions over the row index ``n``."""
    range_df = spark.range(num_rows, numPartitions=NUM_TASKS).toDF("n")
    landing_df = range_df.selectExpr(
        "n AS line_id",
        f"timestamp_seconds(86400 * ({arrival_day})) AS received_at",
        f"timestamp_seconds(3600 * ({post_hour})) AS created_at",
        f"string({post}) AS id",
        f"{likes} AS public_metrics_like_count",
    )
    return conform_to_schema(landing_df, schemas.LANDING_POSTS)


def test_arrivals_spanning_few_days_are_written_without_shuffle(spark, lake, shuffles):
    LandingWriter(lake, checking=False).land(
        generate_landing_df(spark, 200, arrival_day="n % 2")
    )
    assert shuffles == {"posts": 1, "arrivals": 0}
    assert values(lake.table(ARRIVALS).read(), "line_id") == list(range(200))
    assert values(lake.table(ARRIVALS).read([(1,)]), "line_id") == list(
        range(1, 200, 2)
    )


def test_arrivals_spanning_many_days_produce_one_file_per_day(spark, lake):
    LandingWriter(lake, checking=False).announce(
        generate_landing_df(spark, 400, arrival_day="n % 30")
    )
    assert len(list_data_files(lake.table(ARRIVALS))) == 30


def test_deduplication_and_partitioning_share_one_shuffle(spark, lake, shuffles):
    warehouse = Warehouse(lake)
    landing_df = generate_landing_df(
        spark, 400, post="n % 100", likes="n % 200", post_hour="n % 5"
    )
    dimensions.load_dimensions(warehouse, landing_df, [dimensions.TWEET])
    facts.append_facts(warehouse, warehouse.star())
    assert (shuffles["dim_tweet"], shuffles["fact_tweet_engagement"]) == (1, 1)
    dimensions.load_dimensions(warehouse, landing_df, [dimensions.TWEET])
    assert len(list_data_files(warehouse[layout.DIM_TWEET])) == 5
    for table_spec in (layout.DIM_TWEET, layout.FACT_TWEET_ENGAGEMENT):
        assert values(warehouse[table_spec].read(), "like_count") == list(range(200))


def test_skewed_hourly_partition_is_written_by_multiple_tasks(spark, lake):
    warehouse = Warehouse(lake)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        dimensions.load_dimensions(
            warehouse,
            generate_landing_df(spark, 4000, post="n % 2000"),
            [dimensions.TWEET],
        )
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(warehouse[layout.DIM_TWEET])
    ]
    assert sum(rows_per_file) == 2000
    assert max(rows_per_file) < 500


def test_hot_key_duplicates_are_partially_aggregated_before_shuffle(spark, lake):
    landing_df = generate_landing_df(
        spark, 3 * execution.HOT_KEY_ROWS, post="least(n, 9)"
    )
    new_rows_df = dimensions.get_new_rows(Warehouse(lake), dimensions.TWEET, landing_df)
    plan_operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(new_rows_df), re.MULTILINE
    )
    assert plan_operators[plan_operators.index("Exchange") - 1] == "HashAggregate"
    assert values(new_rows_df, "tweet_id") == list("0123456789")


def test_tables_use_zstd_compression(spark, lake):
    table = lake.open(ARRIVALS)
    df = conform_to_schema(generate_landing_df(spark, 10), ARRIVALS.schema)
    table.append(df)
    table.write_files(df)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(table)
    } == {"ZSTD"}
