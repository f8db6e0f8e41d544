"""Line id assignment for deliveries without a stream offset: lines in text files and posts in search responses.

Each file or response reserves an id range in a lake table before any of its data is written. Retries reuse that
range, regardless of which job runs them. Ids increase with arrival time and are greater than any feed offset.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import schemas
from feedmill.functions import utc
from feedmill.operators.joins import prefilter_lookup
from feedmill.schemas import BIGINT, STRING, TIMESTAMP, record
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import TableSpec

FIRST_RESERVED_ID = 1 << 62
IDS_PER_HOUR = 1 << 35


def arrival_day_table_spec(
    name: str, schema: StructType, coarse: bool = False
) -> TableSpec:
    """Build the spec for a landing-layer table partitioned by the UTC day of ``received_at``."""
    derived = {"arrival_day": lambda: utc.period_number("received_at", utc.DAY)}
    return TableSpec(
        "landing", name, schema, tuple(derived), derived=derived, coarse=coarse
    )


# An id request covers one file (page id 0) or one response (empty file name). A modified file is a new request.
ID_REQUEST_SCHEMA = record(
    received_at=TIMESTAMP, file=STRING, page_id=BIGINT, lines=BIGINT
)
LINE_ID_RANGES = arrival_day_table_spec(
    "line_id_ranges", record(ID_REQUEST_SCHEMA, first_line_id=BIGINT)
)


def reserve_id_ranges(
    lake: Lake, requests_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each distinct request with its ``first_line_id``, allocating new ranges after their hour's last range."""
    ranges = lake.open(LINE_ID_RANGES)
    hour = utc.period_number("received_at", utc.HOUR).alias("hour")
    requests_df = scratch.store(requests_df.to(ID_REQUEST_SCHEMA).distinct())
    days = ranges.partitions_of(requests_df)
    next_ids_df = (
        ranges.read(days)
        .groupBy(hour)
        .agg(F.max(F.col("first_line_id") + F.col("lines")).alias("next_id"))
    )
    next_id = F.coalesce("next_id", FIRST_RESERVED_ID + F.col("hour") * IDS_PER_HOUR)
    line_offset = F.sum("lines").over(
        Window.partitionBy("hour").orderBy(*ID_REQUEST_SCHEMA.names)
    ) - F.col("lines")
    new_df = (
        ranges.missing(requests_df, ID_REQUEST_SCHEMA.names, days)
        .select("*", hour)
        .join(next_ids_df, "hour", "left")
    )
    ranges.append(new_df.withColumn("first_line_id", next_id + line_offset))
    return scratch.store(
        requests_df.join(
            prefilter_lookup(ranges.read(days), requests_df, ID_REQUEST_SCHEMA.names),
            ID_REQUEST_SCHEMA.names,
        )
    )


def with_line_ids(lake: Lake, lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Convert text file rows to feed lines, assigning ids by position in the file. Existing ids are preserved.

    The files are scanned once and materialized in ``scratch``, since another scan may split them into different blocks.
    A single task reads each block in order, so positions within a block are consecutive and only need an offset.
    """
    if "line_id" in lines_df.columns:
        return lines_df
    file_key = ["received_at", "file"]
    block_key = ["received_at", "file", "block"]
    indexed_df = scratch.store(
        lines_df.withColumn("place", F.monotonically_increasing_id())
    )
    blocks_df = scratch.store(
        indexed_df.groupBy(*block_key).agg(
            F.count("*").alias("size"), F.max("place").alias("last_place")
        )
    )
    files_df = blocks_df.groupBy(*file_key).agg(
        F.lit(0).alias("page_id"), F.sum("size").alias("lines")
    )
    last_id = (
        F.col("first_line_id")
        + F.sum("size").over(Window.partitionBy(*file_key).orderBy("block"))
        - 1
    )
    offsets_df = blocks_df.join(
        reserve_id_ranges(lake, files_df, scratch), file_key
    ).withColumn("shift", last_id - F.col("last_place"))
    joined_df = indexed_df.join(
        scratch.store(offsets_df.select(*block_key, "shift")), block_key
    )
    return joined_df.withColumn("line_id", F.col("place") + F.col("shift")).select(
        *schemas.FEED_LINES.names
    )
