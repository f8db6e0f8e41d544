"""Builders for small synthetic test rows. Unspecified fields without a default are null."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill import schemas
from feedmill.sources.datasets import DATASET_TABLES


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def wire_time(moment: datetime) -> str:
    return moment.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def get_hour_partition(moment: datetime) -> dict:
    return {
        "year": moment.year,
        "month": moment.month,
        "day": moment.day,
        "hour": moment.hour,
    }


def get_arrival_time(line_id: int) -> datetime:
    return parse_utc("2024-01-10 12:00") + timedelta(minutes=line_id)


def make_landing_row(
    line_id: int, post_id: str, created: str = "2024-01-05 10:15", **fields
) -> dict:
    """Build a landing table row."""
    array_defaults = {
        "referenced_tweets": [],
        "attachments_media_keys": [],
        "entities_mentions": [],
    }
    required_fields = {
        "line_id": line_id,
        "received_at": get_arrival_time(line_id),
        "id": post_id,
        "created_at": parse_utc(created),
    }
    return required_fields | array_defaults | fields


def make_post(post_id: str | None, created: str = "2024-01-05 10:15", **fields) -> dict:
    """Build a post payload in the format used by search pages and feed lines."""
    return {"id": post_id, "created_at": wire_time(parse_utc(created))} | fields


def make_feed_rows(payloads: Iterable[dict | str], first_id: int = 1) -> list[dict]:
    lines = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    return [
        {"line_id": n, "received_at": get_arrival_time(n), "value": line}
        for n, line in enumerate(lines, first_id)
    ]


def make_search_page_row(page_id: int, body: dict | str | None, **fields) -> dict:
    """Build a row for a stored search response."""
    metadata = {
        "page_id": page_id,
        "run_id": 1,
        "keyword": "Fun",
        "fetched_at": get_arrival_time(page_id),
        "status_code": 200,
    }
    return (
        metadata
        | {"body": json.dumps(body) if isinstance(body, dict) else body}
        | fields
    )


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row}.difference(schema.names)
    if unknown_columns:
        raise KeyError(f"no such columns: {unknown_columns}")
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_df_from_tuples(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with multiple partitions from tuples and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, schema, (dict(zip(schema.names, row)) for row in rows)
    ).repartition(3)


def landing(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.LANDING_POSTS, rows)


def make_feed_df(
    spark: SparkSession, *payloads: dict | str, first_id: int = 1
) -> DataFrame:
    return make_df(spark, schemas.FEED_LINES, make_feed_rows(payloads, first_id))


def make_search_pages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.SEARCH_PAGES, rows)


def write_dataset(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every dataset table as Parquet, leaving unspecified tables empty."""
    for name, schema in DATASET_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
