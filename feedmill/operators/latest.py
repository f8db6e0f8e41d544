"""Select the latest row for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike, as_column


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnLike, *columns: ColumnLike
) -> DataFrame:
    """Return one row per key, taking all ``columns`` from the row with the highest ``order_by`` value.

    Partial aggregation means that each task shuffles one row per key, with only the requested columns.
    """
    projected = df.select(
        *keys, F.struct(*columns).alias("_row"), as_column(order_by).alias("_order")
    )
    return (
        projected.groupBy(*keys)
        .agg(F.max_by("_row", "_order").alias("_row"))
        .select(*keys, "_row.*")
    )


def filter_newer_rows(
    df: DataFrame, existing: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Drop rows whose key is already in ``existing`` with an equal or higher ``order_by`` value."""
    versions = existing.select(
        F.col(key).alias("_key"), F.col(order_by).alias("_order")
    )
    return df.join(
        versions,
        (F.col(key) == F.col("_key")) & (F.col(order_by) <= F.col("_order")),
        "left_anti",
    )
