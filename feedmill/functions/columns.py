"""Null-safe helpers for arrays and nested structs."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name.lower() in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def size_or_zero(array_col: ColumnLike) -> Column:
    """Return the array length including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def or_empty(array_col: ColumnLike) -> Column:
    """Coalesce a null array to an empty array."""
    return F.coalesce(array_col, F.array())


def or_zero(number: ColumnLike) -> Column:
    return F.coalesce(number, F.lit(0))


def distinct_items(array_col: ColumnLike) -> Column:
    """Return the distinct non-null elements of an array, in order of first occurrence."""
    return F.array_except(array_col, F.array(F.lit(None)))


def descending(number: ColumnLike) -> Column:
    """Return an integer sort key that reverses the order. Unlike negation, this cannot overflow."""
    return F.bitwise_not(number)


def leaf_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    """Yield the path to every non-struct field in a schema as a tuple of field names."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)
