"""Date and time arithmetic in UTC.

Everything is derived from epoch seconds, so results are independent of the session time zone and locale.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The only accepted format for post timestamps, e.g. 2024-01-10T08:30:00.000Z.
WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def parse_wire_time(text: ColumnLike) -> Column:
    """Parse a wire-format timestamp, returning null for any other format or an invalid date or time."""
    text = as_column(text)
    return F.when(text.rlike(WIRE_TIME_PATTERN), text.try_cast("timestamp_ltz"))


def period_number(timestamp: ColumnLike, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: ColumnLike, seconds: int) -> Column:
    """Floor ``timestamp`` to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def hour_start(timestamp: ColumnLike) -> Column:
    return period_start(timestamp, HOUR)


def add_seconds(timestamp: ColumnLike, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * 1_000_000
    )


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end`` minus ``start``, floored to whole seconds."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


def date_of(timestamp: ColumnLike) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour_of(timestamp: ColumnLike) -> Column:
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def hour_partition(timestamp: ColumnLike) -> dict[str, Column]:
    """Return the year, month, day and hour partition columns."""
    date = date_of(timestamp)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": hour_of(timestamp),
    }


def weekday_number(timestamp: ColumnLike) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_of(timestamp)) + 1


def weekday_name(weekday: ColumnLike) -> Column:
    """Return the English day name for a :func:`weekday_number` value."""
    return F.element_at(F.lit(list(WEEKDAYS)), as_column(weekday))


def is_weekday_in(weekday: ColumnLike, day_names: Sequence[str]) -> Column:
    """Return whether a :func:`weekday_number` value matches one of ``day_names``."""
    return as_column(weekday).isin([WEEKDAYS.index(name) + 1 for name in day_names])
