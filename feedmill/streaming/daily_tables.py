"""Tables for the streaming jobs, partitioned by day so that a batch reads and writes only the days it can affect."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedmill.functions import utc
from feedmill.functions.columns import ColumnLike
from feedmill.schemas import INT, record
from feedmill.sources.tables import Partition, Table, TableSpec

LIVE_INTERVAL = "1 minute"

# Days since 1970-01-01 in UTC.
DAY_COLUMN = "epoch_day"


def build_daily_table_spec(name: str, /, *key: str, **columns: DataType) -> TableSpec:
    """Build the spec for a live table partitioned by ``DAY_COLUMN``, with an optional upsert ``key``."""
    return TableSpec(
        "live", name, record(**columns, **{DAY_COLUMN: INT}), (DAY_COLUMN,), key=key
    )


def to_day_partition(timestamp: ColumnLike) -> Column:
    """Derive the ``DAY_COLUMN`` partition column from a timestamp."""
    return utc.period_number(timestamp, utc.DAY).cast("int").alias(DAY_COLUMN)


def expand_day_partitions(
    days: Iterable[Partition], before: int = 0, after: int = 0
) -> set[Partition]:
    """Return the day partitions plus the ``before`` preceding and ``after`` following days of each."""
    return {(day + offset,) for (day,) in days for offset in range(-before, after + 1)}


def deduplicate_across_batches(
    state_table: Table,
    df: DataFrame,
    key: Sequence[str],
    days: Collection[Partition],
    batch_id: int,
) -> DataFrame:
    """Record new rows in ``state_table`` under ``batch_id`` and return those not seen in any earlier batch.

    ``df`` must already be deduplicated within the batch.
    """
    state_table.append_missing(df.withColumn("batch", F.lit(batch_id)), key, days)
    return state_table.read(days).filter(F.col("batch") == batch_id).drop("batch")
