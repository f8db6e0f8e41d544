"""Table definitions for the star schema."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.operators.execution import map_concurrently
from feedmill.schemas import HOUR_COLUMNS, TIMESTAMP, record
from feedmill.sources.lake import TableCache
from feedmill.sources.tables import Table, TableSpec

DIM_TWEET = TableSpec("dimensions", "dim_tweet", schemas.DIM_TWEET, HOUR_COLUMNS)
DIM_USER = TableSpec("dimensions", "dim_user", schemas.DIM_USER, HOUR_COLUMNS)
DIM_PLACE = TableSpec("dimensions", "dim_place", schemas.DIM_PLACE, HOUR_COLUMNS)
DIM_MEDIA = TableSpec("dimensions", "dim_media", schemas.DIM_MEDIA, HOUR_COLUMNS)
DIMENSION_TABLES = (DIM_TWEET, DIM_USER, DIM_PLACE, DIM_MEDIA)

ID_RANGES = 256


def _derive_id_range() -> Column:
    """Derive the ``id_range`` partition value from the tweet's Snowflake ID.

    The ID stores its creation time in milliseconds above the low 22 bits, so a range of 2^48 spans about 19 hours and
    recent posts fall in few partitions. Values wrap around at ``ID_RANGES``. IDs that are not valid bigints map to 0.
    """
    return F.coalesce(
        F.pmod(
            F.shiftright(F.col("tweet_id").try_cast("bigint"), 48), F.lit(ID_RANGES)
        ),
        F.lit(0),
    )


FACT_TWEET_ENGAGEMENT = TableSpec(
    "facts",
    "fact_tweet_engagement",
    schemas.FACT_TWEET_ENGAGEMENT,
    ("id_range",),
    derived={"id_range": _derive_id_range},
)
FACT_USER_ACTIVITY = TableSpec(
    "facts", "fact_user_activity", schemas.FACT_USER_ACTIVITY
)
FACT_USER_TWEETS = TableSpec("facts", "fact_user_tweets", schemas.FACT_USER_TWEETS)
FACT_TOTALS = TableSpec("facts", "fact_totals", schemas.FACT_TOTALS)
FACT_TABLES = (FACT_TWEET_ENGAGEMENT, FACT_USER_ACTIVITY, FACT_USER_TWEETS, FACT_TOTALS)

TOTALS_HISTORY = TableSpec(
    "facts",
    "totals_history",
    record(record(refreshed_at=TIMESTAMP), schemas.TOTALS_MEASURES),
)


class StarDimensions(NamedTuple):
    """DataFrames for the four dimension tables."""

    tweets: DataFrame
    users: DataFrame
    places: DataFrame
    media: DataFrame


class Warehouse(TableCache):
    """Access to a lake's star schema tables, scoped to a single job."""

    def create(self) -> list[Table]:
        """Create both databases and all eight tables if they do not exist."""
        return [self[spec] for spec in (*DIMENSION_TABLES, *FACT_TABLES)]

    def restore(self, rows_by_table: Mapping[TableSpec, DataFrame]) -> None:
        """Append exported rows to their tables unchanged."""
        map_concurrently(
            self.spark,
            lambda spec: self[spec].append(rows_by_table[spec]),
            rows_by_table,
        )

    def star(self) -> StarDimensions:
        """Read the current contents of the four dimension tables."""
        return StarDimensions(*(self[spec].read() for spec in DIMENSION_TABLES))
