"""The landing table, partitioned by post creation hour, and the batch jobs that load it."""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions import utc
from feedmill.ingest import lines, pages
from feedmill.ingest.line_ids import arrival_day_table_spec
from feedmill.operators.execution import cached, run_concurrently
from feedmill.schemas import BOOLEAN, HOUR_COLUMNS, HOUR_PARTITION, INT, STRING, record
from feedmill.sources.lake import Lake, TableCache
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import Table, TableSpec

LANDING = TableSpec(
    "landing", "posts", record(schemas.LANDING_POSTS, HOUR_PARTITION), HOUR_COLUMNS
)

# The same rows in ingestion order, used as a streaming source. Never compacted.
ARRIVALS = arrival_day_table_spec(
    "arrivals", record(schemas.LANDING_POSTS, arrival_id=STRING), coarse=True
)

RAW_LINES = arrival_day_table_spec("raw_lines", schemas.FEED_LINES)
QUARANTINE = TableSpec(
    "landing",
    "quarantined_lines",
    record(schemas.FEED_LINES, reason=STRING),
    sparse=True,
)
PAGE_QUARANTINE = TableSpec(
    "landing",
    "quarantined_page_posts",
    record(pages.ORIGIN, value=STRING, reason=STRING),
    sparse=True,
)

# The starting high-water mark of each land_new_batches run, and whether the run completed.
BATCH_CHECKPOINTS = TableSpec(
    "landing", "batch_marks", record(entry=INT, mark=INT, finished=BOOLEAN)
)


class LandingWriter(TableCache):
    """Writer for the landing-layer tables.

    When ``checking`` is true, rows already in the target table are skipped, which makes retries idempotent.
    """

    def __init__(self, lake: Lake, checking: bool = True):
        super().__init__(lake)
        self.checking = checking

    def add(self, spec: TableSpec, df: DataFrame, *key_cols: str) -> None:
        self[spec].append(self[spec].missing(df, key_cols) if self.checking else df)

    def announce(self, posts_df: DataFrame) -> None:
        self.add(ARRIVALS, posts_df.withColumn("arrival_id", F.lit(None)), "line_id")

    def land(self, posts_df: DataFrame) -> None:
        """Append rows with the landing schema to the landing and arrivals tables."""
        with_hour_df = with_post_hour(posts_df)
        run_concurrently(
            self.spark,
            lambda: self.add(LANDING, with_hour_df, "line_id"),
            lambda: self.announce(posts_df),
        )

    def land_lines(self, feed_df: DataFrame) -> None:
        """Ingest valid lines and quarantine invalid ones."""
        with cached(lines.parse_lines(feed_df)) as parsed_df:
            parsed_df.count()
            run_concurrently(
                self.spark,
                lambda: self.land(lines.accepted_lines(parsed_df)),
                lambda: self.add(
                    QUARANTINE, lines.rejected_lines(parsed_df), "line_id"
                ),
            )

    def land_pages(self, responses_df: DataFrame, batch_id: int | None = None) -> None:
        """Enrich, clean and ingest posts from search responses, and quarantine invalid pages and posts.

        If ``batch_id`` is omitted, each page uses its sequence number among the valid pages of its collector run.
        """
        with Scratch(self.spark, "pages") as scratch:
            parsed_df = scratch.store(pages.parse_pages(responses_df))
            valid_df = pages.with_first_line_ids(
                self.lake, pages.usable_pages(parsed_df), scratch
            )
            valid_df = (
                pages.with_batch_id(valid_df)
                if batch_id is None
                else valid_df.withColumn("batch_id", F.lit(batch_id))
            )
            posts_df = scratch.store(pages.to_landing_layout(valid_df))
            run_concurrently(
                self.spark,
                lambda: self.land(posts_df.filter("reason IS NULL")),
                lambda: self.add(
                    PAGE_QUARANTINE,
                    posts_df.filter("reason IS NOT NULL"),
                    *pages.ORIGIN.names,
                ),
                lambda: self.add(
                    pages.REJECTED_PAGES, pages.rejected_pages(parsed_df), "page_id"
                ),
            )


class _CheckpointLog:
    """Tracks the latest entry in ``BATCH_CHECKPOINTS``."""

    def __init__(self, lake: Lake):
        self._table = lake.open(BATCH_CHECKPOINTS)
        self._entry, self.mark, self.finished = self._table.read().orderBy(
            F.desc("entry")
        ).first() or (0, None, True)

    def note(self, high_water_mark: int | None, finished: bool) -> None:
        """Append a checkpoint entry."""
        self._entry, self.mark, self.finished = (
            self._entry + 1,
            high_water_mark,
            finished,
        )
        values = {
            "entry": F.lit(self._entry),
            "mark": F.lit(high_water_mark),
            "finished": F.lit(finished),
        }
        self._table.append(
            self._table.spark.range(1, numPartitions=1).withColumns(values)
        )


def with_post_hour(df: DataFrame) -> DataFrame:
    """Add the partition columns. Late-arriving rows are still partitioned by the post's creation hour."""
    return df.withColumns(utc.hour_partition("created_at"))


def with_arrival_ids(scanned: DataFrame) -> DataFrame:
    """Derive ``arrival_id`` from each row's original file position in an ``ARRIVALS`` scan. Rewrites persist the id."""
    position_id = F.concat_ws(
        ":", "line_id", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    return scanned.withColumn("arrival_id", F.coalesce("arrival_id", position_id))


def quarantine(lake: Lake, parsed_df: DataFrame) -> None:
    """Append rejected lines to the quarantine table, skipping those already present."""
    lake.open(QUARANTINE).append_missing(lines.rejected_lines(parsed_df), ["line_id"])


def land_snapshot(lake: Lake, feed_df: DataFrame) -> None:
    """Overwrite the landing table with the valid lines of ``feed_df``, and the quarantine table with the rest."""
    if lake.table(BATCH_CHECKPOINTS).folder.exists():
        _CheckpointLog(lake).note(None, finished=True)
    with cached(lines.parse_lines(feed_df)) as parsed_df:
        lake.open(QUARANTINE).replace(lines.rejected_lines(parsed_df))
        run_concurrently(
            lake.spark,
            lambda: lake.open(LANDING).replace(
                with_post_hour(lines.accepted_lines(parsed_df))
            ),
            lambda: LandingWriter(lake).announce(lines.accepted_lines(parsed_df)),
        )


def get_high_water_mark(landing_df: DataFrame) -> int:
    """Return the maximum ``batch_id`` in the landing rows, with a lower bound of 0."""
    return landing_df.agg(F.greatest(F.max("batch_id"), F.lit(0))).first()[0]


def land_new_batches(lake: Lake, feed_df: DataFrame) -> int:
    """Append valid lines from batches above the landing table's high-water mark, and return the mark used.

    After an interrupted run, the next run reuses its mark and skips lines already written. This assumes complete
    batches with increasing ids: the remainder of a partially delivered batch and all data from a restarted collector
    are skipped. The landing stream tracks offsets instead and loses no data in either case.
    """
    checkpoint = _CheckpointLog(lake)
    writer = LandingWriter(lake, checking=not checkpoint.finished)
    high_water_mark = (
        get_high_water_mark(writer[LANDING].read())
        if checkpoint.finished
        else checkpoint.mark
    )
    checkpoint.note(high_water_mark, finished=False)
    with cached(lines.parse_lines(feed_df)) as parsed_df:
        quarantine(lake, parsed_df)
        writer.land(
            lines.accepted_lines(parsed_df).filter(F.col("batch_id") > high_water_mark)
        )
    checkpoint.note(high_water_mark, finished=True)
    return high_water_mark


def land_raw_lines(
    lake: Lake,
    raw_table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Ingest or quarantine the lines of a ``RAW_LINES`` table received in ``[start, end)``.

    Lines already ingested or quarantined are skipped, so ranges may overlap. Partitions outside the range are pruned.
    """
    start_ts = start.timestamp() if start else -math.inf
    end_ts = end.timestamp() if end else math.inf
    feed_df = raw_table.read(
        [
            (day,)
            for (day,) in raw_table.files()
            if start_ts - utc.DAY < day * utc.DAY < end_ts
        ]
    )
    if start:
        feed_df = feed_df.filter(F.col("received_at") >= start)
    if end:
        feed_df = feed_df.filter(F.col("received_at") < end)
    LandingWriter(lake).land_lines(feed_df)


def posts_between(landing_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return landing rows for posts created in ``[start, end)``, pruning hourly partitions outside the range."""
    first = start.astimezone(UTC)
    last = end.astimezone(UTC) - timedelta(microseconds=1)
    hour_key = F.expr("((year * 100L + month) * 100 + day) * 100 + hour")
    return landing_df.filter(
        F.col("year").between(first.year, last.year)
        & hour_key.between(int(f"{first:%Y%m%d%H}"), int(f"{last:%Y%m%d%H}"))
        & (F.col("created_at") >= start)
        & (F.col("created_at") < end)
    )
