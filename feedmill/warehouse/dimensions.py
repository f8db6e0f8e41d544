"""Incremental loads of the four dimension tables.

Each dimension stores snapshots, partitioned by the hour of the source post. A load appends the distinct rows for each
ID not yet present in its hourly partition. All versions from that first load are kept, and later ones are ignored.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions import utc
from feedmill.functions.posts import FOLLOWERS, popularity_tier
from feedmill.ingest.landing import with_post_hour
from feedmill.operators.execution import map_concurrently
from feedmill.operators.joins import skew_join
from feedmill.operators.reshape import union_by_name
from feedmill.schemas import HOUR_COLUMNS
from feedmill.sources.scratch import materialize
from feedmill.sources.tables import Partition, TableSpec
from feedmill.warehouse import layout
from feedmill.warehouse.layout import Warehouse

REFRESH_SECONDS = 5 * utc.MINUTE


@dataclass(frozen=True, eq=False)
class Dimension:
    """Column mapping from landing rows to a dimension. Columns that are neither renamed nor derived pass through."""

    name: str
    table: TableSpec
    key: str
    renamed: Mapping[str, str]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    def rows(self, landing: DataFrame, *extra_columns: str) -> DataFrame:
        """Project landing rows to the dimension schema plus ``extra_columns``, dropping rows with a null key."""
        enriched = with_post_hour(landing).withColumns(
            {name: derive() for name, derive in self.derived.items()}
        )
        columns = (
            f"`{self.renamed.get(name, name)}` AS `{name}`"
            for name in self.table.schema.names
        )
        return enriched.selectExpr(*columns, *extra_columns).filter(
            f"{self.key} IS NOT NULL"
        )


TWEET = Dimension(
    "tweet",
    layout.DIM_TWEET,
    key="tweet_id",
    renamed={
        "tweet_id": "id",
        "tweet_text": "text",
        "hashtags_list": "hashtags",
        **{
            counter: f"public_metrics_{counter}"
            for counter in schemas.POST_COUNTERS.names
        },
        "language": "lang",
        "tweet_date": "created_at",
        "who_can_reply": "reply_settings",
        "media_ids": "attachments_media_keys",
        "tweet_location": "geo_place_id",
        "edit_history_ids": "edit_history_tweet_ids",
    },
)
USER = Dimension(
    "user",
    layout.DIM_USER,
    key="user_id",
    renamed={
        "username": "user_username",
        "name": "user_name",
        "profile_description": "user_description",
        "location": "user_location",
        "profile_image": "user_profile_image_url",
        "pinned_tweet_id": "user_pinned_tweet_id",
        "profile_creation_date": "user_created_at",
        "protected": "user_protected",
        "verified": "user_verified",
        **{
            counter: f"user_public_metrics_{counter}"
            for counter in schemas.USER_COUNTERS.names
        },
    },
    derived={"user_popularity": lambda: popularity_tier(FOLLOWERS)},
)
PLACE = Dimension(
    "place",
    layout.DIM_PLACE,
    key="place_id",
    renamed={"place_fullname": "place_full_name", "place_type": "place_place_type"},
)
MEDIA = Dimension(
    "media", layout.DIM_MEDIA, key="media_id", renamed={"media_id": "media_media_key"}
)

DIMENSIONS = (TWEET, USER, PLACE, MEDIA)


def get_new_rows(
    warehouse: Warehouse,
    dimension: Dimension,
    landing: DataFrame,
    partitions: Collection[Partition] | None = None,
) -> DataFrame:
    """Return the rows that loading ``landing`` would append, reading only IDs from the table's affected partitions."""
    return warehouse[dimension.table].missing_versions(
        dimension.rows(landing), [dimension.key], partitions
    )


def get_affected_hours(warehouse: Warehouse, landing: DataFrame) -> list[Partition]:
    """Return the hourly dimension partitions that the landing rows belong to."""
    return warehouse.lake.table(layout.DIM_TWEET).partitions_of(with_post_hour(landing))


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, landing: DataFrame
) -> DataFrame:
    """Load one dimension and return the appended rows."""
    new_rows = materialize(
        get_new_rows(
            warehouse, dimension, landing, get_affected_hours(warehouse, landing)
        )
    )
    warehouse[dimension.table].append(new_rows)
    return new_rows


def load_dimensions(
    warehouse: Warehouse,
    landing: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Load the dimensions concurrently. Idempotent: rerunning a complete or interrupted load adds only missing rows."""
    partitions = get_affected_hours(warehouse, landing)

    def append_new_rows(dimension: Dimension) -> None:
        warehouse[dimension.table].append(
            get_new_rows(warehouse, dimension, landing, partitions), clustered=True
        )

    map_concurrently(warehouse.spark, append_new_rows, dimensions)


def catch_up(
    warehouse: Warehouse, landing: DataFrame, refresh_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Backfill the dimensions in one run, with the same result as an incremental load every ``refresh_seconds``.

    For each ID and hour, only the rows due at its first refresh are loaded. Returns a report with the time of that
    refresh, the number of rows loaded and the number of later records ignored.
    """
    partitions = get_affected_hours(warehouse, landing)
    next_refresh_at = utc.add_seconds(
        utc.period_start("received_at", refresh_seconds), refresh_seconds
    )
    backlog = landing.withColumns(
        {"loaded_at": next_refresh_at, "post_hour": utc.hour_start("created_at")}
    )

    def backfill_dimension(dimension: Dimension) -> DataFrame:
        table = warehouse[dimension.table]
        snapshot_keys = [dimension.key, *HOUR_COLUMNS]
        first_refreshes = (
            dimension.rows(backlog, "post_hour", "loaded_at", "line_id")
            .groupBy(*snapshot_keys, "post_hour", "loaded_at")
            .agg(F.count_distinct("line_id").alias("lines"))
            .groupBy(*snapshot_keys, "post_hour")
            .agg(
                F.min("loaded_at").alias("loaded_at"),
                (F.sum("lines") - F.min_by("lines", "loaded_at")).alias(
                    "ignored_lines"
                ),
            )
        )
        versions = dimension.rows(backlog, "loaded_at").distinct()
        missed_refreshes = table.missing(first_refreshes, [dimension.key], partitions)
        new_rows = materialize(
            skew_join(versions, missed_refreshes, [*snapshot_keys, "loaded_at"])
        )
        table.append(new_rows)
        report = new_rows.groupBy(
            dimension.key, "post_hour", "loaded_at", "ignored_lines"
        ).count()
        return report.selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS entity_id",
            "post_hour",
            "loaded_at",
            "count AS row_count",
            "ignored_lines",
        )

    return union_by_name(
        map_concurrently(warehouse.spark, backfill_dimension, DIMENSIONS)
    )
