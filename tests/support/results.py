"""Helpers for collecting and comparing query results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from feedmill.sources.datasets import DATASET_TABLES
from feedmill.sources.tables import Table

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps converted to UTC."""
    rows = (df.select(*columns) if columns else df).collect()
    normalized_rows = [tuple(map(_to_utc, row)) for row in rows]
    return sorted(
        normalized_rows,
        key=lambda row: [(value is not None, _to_sort_key(value)) for value in row],
    )


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _to_sort_key(value):
    return repr(value) if isinstance(value, (list, dict)) else value


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted(df, column)]


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.folder.path.removeprefix("file:")).rglob("*.parquet"))


def get_query_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily set session configs. On exit they revert to their defaults, not their previous values."""
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changes:
            spark.conf.unset(key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in DATASET_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def _count_normalized_rows(rows: list[tuple]) -> Counter:
    def normalize(value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=None)
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's schema and rows, including duplicates, in any row order."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        expected_dtypes = [
            (name, SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in cursor.description
        ]
        expected = _count_normalized_rows(cursor.fetchall())
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} instead of {expected_dtypes}"
    actual = _count_normalized_rows(collect_sorted(result_df))
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"
