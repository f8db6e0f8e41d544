"""The five dashboard tables. They aggregate dimension rows, including every stored version and hourly snapshot."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions import utc
from feedmill.functions.posts import MISSING_TEXT, MISSING_TIER
from feedmill.operators.execution import map_concurrently
from feedmill.operators.ranking import top_k, top_k_per_group
from feedmill.operators.reshape import union_by_name
from feedmill.schemas import BIGINT, INT, STRING, record
from feedmill.sources.tables import Partition, TableSpec
from feedmill.warehouse.layout import StarDimensions, Warehouse

TOP_K = 10

TOP_HASHTAGS = TableSpec(
    "dashboard", "top_hashtags", record(rank=INT, hashtag=STRING, count=BIGINT)
)
TOP_USERS = TableSpec(
    "dashboard", "top_users", record(rank=INT, username=STRING, followers_count=BIGINT)
)
TWEETS_BY_WEEKDAY = TableSpec(
    "dashboard",
    "tweets_by_weekday",
    record(week_day=STRING, day_order=INT, count=BIGINT),
)
MEDIA_TYPE_COUNTS = TableSpec(
    "dashboard", "media_type_counts", record(media_type=STRING, count=BIGINT)
)
POPULARITY_COUNTS = TableSpec(
    "dashboard", "popularity_counts", record(user_popularity=STRING, count=BIGINT)
)

# Daily partial aggregates for each panel, so that a refresh recomputes only the days that changed.
DAY_COLUMNS = ("year", "month", "day")
DAILY_VALUES = TableSpec(
    "dashboard",
    "daily_values",
    record(panel=STRING, label=STRING, value=BIGINT, year=INT, month=INT, day=INT),
    DAY_COLUMNS,
)


def _explode_hashtags(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn("hashtag", F.explode("hashtags_list")).filter(
        "hashtag IS NOT NULL"
    )


def _filter_users_with_username(users: DataFrame) -> DataFrame:
    return users.filter("username IS NOT NULL")


def _with_weekday(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn(
        "week_day", utc.weekday_name(utc.weekday_number("tweet_date"))
    )


def _filter_media_with_type(media: DataFrame) -> DataFrame:
    return media.filter(F.col("media_type") != MISSING_TEXT)


def _filter_users_with_tier(users: DataFrame) -> DataFrame:
    return users.filter(F.col("user_popularity") != MISSING_TIER)


def _sort_by_weekday(counts: DataFrame) -> DataFrame:
    day_order = (
        F.array_position(F.lit(list(utc.WEEKDAYS)), F.col("week_day"))
        .cast("int")
        .alias("day_order")
    )
    return counts.select("week_day", day_order, "count").orderBy("day_order")


def compute_distinct_counts(media: DataFrame, users: DataFrame) -> DataFrame:
    """For each media type and popularity tier, count rows, distinct IDs and IDs exclusive to that label."""
    labelled_ids = union_by_name(
        [
            _filter_media_with_type(media).selectExpr(
                "'media' AS panel", "media_type AS label", "media_id AS id"
            ),
            _filter_users_with_tier(users).selectExpr(
                "'popularity' AS panel", "user_popularity AS label", "user_id AS id"
            ),
        ]
    )
    return (
        labelled_ids.groupBy("panel", "id", "label")
        .count()
        .withColumn(
            "labels_of_id", F.count("id").over(Window.partitionBy("panel", "id"))
        )
        .groupBy("panel", "label")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("id").alias("id_count"),
            F.count_if(F.col("labels_of_id") == 1).alias("only_count"),
        )
    )


class Panel(NamedTuple):
    """A dashboard chart that groups a dimension by ``label`` and aggregates ``value`` as a row count or a maximum."""

    name: str
    table: TableSpec
    dimension: str
    labelled: Callable[[DataFrame], DataFrame]
    label: str
    value: str = "count"

    def tally(self, df: DataFrame, *group_columns: str) -> DataFrame:
        """Aggregate the panel's value by ``group_columns`` and label."""
        agg_expr = F.count("*") if self.value == "count" else F.max(self.value)
        return (
            self.labelled(df)
            .groupBy(*group_columns, self.label)
            .agg(agg_expr.alias(self.value))
        )

    def present(self, aggregates: DataFrame) -> DataFrame:
        """Format aggregates for the panel's table, applying top-k ranking or weekday ordering where needed."""
        if "rank" in self.table.schema.names:
            return top_k(aggregates, TOP_K, self.value, self.label)
        return _sort_by_weekday(aggregates) if self.label == "week_day" else aggregates

    def compute(self, df: DataFrame) -> DataFrame:
        """Compute the panel's result from the given dimension rows."""
        return self.present(self.tally(df))

    def daily_values(self, star: StarDimensions) -> DataFrame:
        """Compute the panel's daily partial aggregates for ``DAILY_VALUES``.

        Maximums are pruned to each day's top k, since a value outside it cannot be in the overall top k.
        """
        aggregates = self.tally(getattr(star, self.dimension), *DAY_COLUMNS)
        if self.value != "count":
            aggregates = top_k_per_group(
                aggregates,
                DAY_COLUMNS,
                TOP_K,
                F.desc_nulls_last(self.value),
                self.label,
            )
        columns = (
            f"'{self.name}' AS panel",
            f"{self.label} AS label",
            f"{self.value} AS value",
        )
        return aggregates.selectExpr(*columns, *DAY_COLUMNS)

    def combine(self, daily_values: DataFrame) -> DataFrame:
        """Roll up the daily aggregates in ``DAILY_VALUES`` into the panel's overall result."""
        grouped = daily_values.filter(F.col("panel") == self.name).groupBy(
            F.col("label").alias(self.label)
        )
        return self.present(
            grouped.agg(
                (F.sum if self.value == "count" else F.max)("value").alias(self.value)
            )
        )


# Hashtags are case-sensitive and every occurrence is counted. Missing media types and tiers are excluded.
HASHTAGS = Panel("hashtags", TOP_HASHTAGS, "tweets", _explode_hashtags, "hashtag")
USERS = Panel(
    "users",
    TOP_USERS,
    "users",
    _filter_users_with_username,
    "username",
    "followers_count",
)
WEEKDAYS = Panel("weekdays", TWEETS_BY_WEEKDAY, "tweets", _with_weekday, "week_day")
MEDIA = Panel(
    "media", MEDIA_TYPE_COUNTS, "media", _filter_media_with_type, "media_type"
)
POPULARITY = Panel(
    "popularity", POPULARITY_COUNTS, "users", _filter_users_with_tier, "user_popularity"
)
PANELS = (HASHTAGS, USERS, WEEKDAYS, MEDIA, POPULARITY)


def publish(
    warehouse: Warehouse,
    star: StarDimensions,
    days: Collection[Partition] | None = None,
) -> None:
    """Recompute ``days`` (all by default) from their rows in ``star`` and overwrite the five dashboard tables."""
    daily_table = warehouse[DAILY_VALUES]
    recomputed = union_by_name(panel.daily_values(star) for panel in PANELS)
    # A plain overwrite is safe when an interruption could only lose days that are being recomputed anyway.
    if (stored_days := set(daily_table.files())) <= set(days or ()):
        daily_table.replace(recomputed)
    else:
        daily_table.rewrite(recomputed, replaced=stored_days if days is None else days)
    daily_values = daily_table.read()
    map_concurrently(
        warehouse.spark,
        lambda panel: warehouse[panel.table].replace(panel.combine(daily_values)),
        PANELS,
    )


def read_published_results(warehouse: Warehouse) -> DataFrame:
    """Read the dashboard tables into one DataFrame with ``panel``, ``label`` and ``value`` columns."""
    return union_by_name(
        warehouse[panel.table]
        .read()
        .selectExpr(
            f"'{panel.name}' AS panel",
            f"{panel.label} AS label",
            f"{panel.value} AS value",
        )
        for panel in PANELS
    )
