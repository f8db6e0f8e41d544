"""Column profiling and referential integrity reports for the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike, as_column
from feedmill.operators.reshape import union_by_name
from feedmill.sources.tables import Table
from feedmill.warehouse.layout import StarDimensions


def describe(table: Table) -> DataFrame:
    """Return one row per column with its catalog metadata, row count and null count, using a single table scan."""

    def build_column_stats(position: int, column) -> Column:
        return F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(column.dataType).alias("data_type"),
            F.lit(column.isPartition).alias("is_partition"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(`{column.name}` IS NULL) AS null_count"),
        )

    columns = enumerate(table.spark.catalog.listColumns(table.name), start=1)
    stats = table.read().agg(
        F.array(*(build_column_stats(*column) for column in columns)).alias("columns")
    )
    return stats.select(F.lit(table.spec.name).alias("table_name"), F.inline("columns"))


def _check_foreign_key(
    name: str,
    source: DataFrame,
    foreign_key: ColumnLike,
    target: DataFrame,
    target_key: str,
) -> DataFrame:
    """Compare source and target IDs with a union and aggregation, which avoids a join and tolerates skewed keys."""
    source_ids = source.select(
        as_column(foreign_key).alias("id"),
        F.lit(True).alias("used"),
        F.lit(0).alias("stored"),
    )
    target_ids = target.selectExpr(
        f"{target_key} AS id", "false AS used", "1 AS stored"
    )
    return (
        source_ids.unionByName(target_ids)
        .groupBy("id")
        .agg(F.max("used").alias("used"), F.sum("stored").alias("stored"))
        .selectExpr(
            f"'{name}' AS link",
            "count(id) FILTER (WHERE used AND stored > 0) AS matched_ids",
            "count(id) FILTER (WHERE stored = 0) AS missing_ids",
            "count(id) FILTER (WHERE NOT used) AS unreferenced_ids",
            "count(id) FILTER (WHERE stored > 1) AS repeated_ids",
            "coalesce(sum(stored) FILTER (WHERE id IS NULL), 0) AS null_id_rows",
        )
    )


def check_referential_integrity(
    star: StarDimensions, engagement: DataFrame, activity: DataFrame
) -> DataFrame:
    """Count matched, missing, unreferenced and duplicate IDs, and target rows with a null ID, per relationship."""
    return union_by_name(
        [
            _check_foreign_key(
                "tweet_user", star.tweets, "author_id", star.users, "user_id"
            ),
            _check_foreign_key(
                "tweet_media",
                star.tweets,
                F.explode("media_ids"),
                star.media,
                "media_id",
            ),
            _check_foreign_key(
                "tweet_place", star.tweets, "tweet_location", star.places, "place_id"
            ),
            _check_foreign_key(
                "tweet_engagement", star.tweets, "tweet_id", engagement, "tweet_id"
            ),
            _check_foreign_key(
                "user_activity", star.users, "user_id", activity, "user_id"
            ),
        ]
    )
