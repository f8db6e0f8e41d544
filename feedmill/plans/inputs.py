"""Dataset readers and sandbox setup for the built-in queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.ingest.landing import LANDING, with_post_hour
from feedmill.operators.execution import repartition_if_small
from feedmill.operators.reshape import union_by_name
from feedmill.schemas import HOUR_COLUMNS
from feedmill.sources.datasets import read_table
from feedmill.sources.lake import Lake
from feedmill.sources.tables import Table, TableSpec
from feedmill.warehouse import layout
from feedmill.warehouse.dimensions import DIMENSIONS, Dimension
from feedmill.warehouse.layout import StarDimensions, Warehouse

# Maps each warehouse table to the dataset table that holds its export.
EXPORTED_TABLES = {
    layout.DIM_TWEET: "stored_tweets",
    layout.DIM_USER: "stored_users",
    layout.DIM_PLACE: "stored_places",
    layout.DIM_MEDIA: "stored_media",
    layout.FACT_TWEET_ENGAGEMENT: "stored_engagement",
    layout.FACT_USER_ACTIVITY: "stored_activity",
}
SEED_TABLES = {LANDING: "landing_posts", **EXPORTED_TABLES}


def post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, nested posts used by the search queries."""
    return read_table(spark, data_dir, "post_archive")


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored search responses. Parsing is expensive, so small tables are repartitioned to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "search_pages"))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed lines, repartitioned as in :func:`search_pages`."""
    return repartition_if_small(read_table(spark, data_dir, "feed_lines"))


def landing_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed posts, one row per delivery."""
    return read_table(spark, data_dir, "landing_posts")


def sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual sentiment labels for a subset of the landed posts."""
    return read_table(spark, data_dir, "sentiment_labels")


def read_exported_table(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    """Read the export of the landing table or a warehouse table."""
    return read_table(spark, data_dir, SEED_TABLES[table])


def read_exported_star(spark: SparkSession, data_dir: str) -> StarDimensions:
    """Read the exports of the four dimension tables."""
    return StarDimensions(
        *(
            read_exported_table(spark, data_dir, table)
            for table in layout.DIMENSION_TABLES
        )
    )


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Warehouse:
    """Create a sandbox warehouse and seed the given tables from the dataset's exports."""
    warehouse = Warehouse(Lake.sandbox(spark))
    warehouse.restore(
        {table: read_exported_table(spark, data_dir, table) for table in tables}
    )
    return warehouse


def create_sandbox_lake(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a sandbox warehouse seeded with all of the dataset's warehouse exports and its landed posts."""
    warehouse = Warehouse(Lake.sandbox(spark))
    seed_data = {
        table: read_exported_table(spark, data_dir, table) for table in SEED_TABLES
    }
    warehouse.restore(seed_data | {LANDING: with_post_hour(seed_data[LANDING])})
    return warehouse


def seed_landing_table(lake: Lake, data_dir: str) -> Table:
    """Append the dataset's landed posts to the lake's landing table and return the table."""
    table = lake.open(LANDING)
    table.append(with_post_hour(landing_posts(lake.spark, data_dir)))
    return table


def ids_before_and_after(
    warehouse: Warehouse, data_dir: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return ``dimension``, hour and ``id`` for all exported (``after`` false) and current (``after`` true) rows."""

    def read_dimension_ids(dimension: Dimension) -> DataFrame:
        before = read_exported_table(
            warehouse.spark, data_dir, dimension.table
        ).withColumn("after", F.lit(False))
        after = warehouse[dimension.table].read().withColumn("after", F.lit(True))
        columns = (
            f"'{dimension.name}' AS dimension",
            *HOUR_COLUMNS,
            f"{dimension.key} AS id",
            "after",
        )
        return before.unionByName(after).selectExpr(*columns)

    return union_by_name(map(read_dimension_ids, dimensions))
