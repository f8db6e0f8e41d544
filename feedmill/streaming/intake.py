"""Streaming ingestion of feed lines and search responses into the raw, landing and quarantine tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmill.ingest.landing import (
    LANDING,
    PAGE_QUARANTINE,
    QUARANTINE,
    RAW_LINES,
    LandingWriter,
)
from feedmill.ingest.line_ids import LINE_ID_RANGES, with_line_ids
from feedmill.ingest.pages import REJECTED_PAGES
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import TableSpec
from feedmill.streaming.runner import (
    TriggerInterval,
    is_compaction_due,
    create_stream_writer,
)

INGEST_INTERVAL = "2 seconds"

IngestHandler = Callable[[LandingWriter, DataFrame, int], None]


def _ingest_exactly_once(
    stream_df: DataFrame,
    lake: Lake,
    query_name: str,
    interval: TriggerInterval,
    ingest_batch: IngestHandler,
    *specs_to_compact: TableSpec
) -> StreamingQuery:
    """Call ``ingest_batch`` on every batch and periodically compact the tables in ``specs_to_compact``.

    Only the first batch after startup can be a replay, so only that batch is deduplicated against the tables.
    Unlike Spark's file sink, this writes plain directories that batch jobs can append to and compact.
    """
    writer = LandingWriter(
        lake,
        checking=lake.has_progress(query_name) or lake.table(LANDING).folder.exists(),
    )
    tables = [writer[spec] for spec in specs_to_compact]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(writer, batch_df, batch_id)
        writer.checking = False
        if is_compaction_due(batch_id):
            for table in tables:
                table.merge_small_files(table.files())

    return (
        create_stream_writer(stream_df, lake, query_name, interval)
        .foreachBatch(process_batch)
        .start()
    )


def start_raw_lines(
    lake: Lake, feed: DataFrame, interval: TriggerInterval = INGEST_INTERVAL
) -> StreamingQuery:
    """Append every line from a feed table or line files to ``RAW_LINES``, exactly as received."""

    def ingest_batch(
        writer: LandingWriter, batch_df: DataFrame, _batch_id: int
    ) -> None:
        with Scratch(lake.spark, "lines") as scratch:
            writer.add(RAW_LINES, with_line_ids(lake, batch_df, scratch), "line_id")

    return _ingest_exactly_once(
        feed, lake, "raw_lines", interval, ingest_batch, RAW_LINES, LINE_ID_RANGES
    )


def start_landing(
    lake: Lake, feed: DataFrame, interval: TriggerInterval = INGEST_INTERVAL
) -> StreamingQuery:
    """Append every line from a feed table or line files to the landing or quarantine table."""

    def ingest_batch(
        writer: LandingWriter, batch_df: DataFrame, _batch_id: int
    ) -> None:
        with Scratch(lake.spark, "lines") as scratch:
            writer.land_lines(with_line_ids(lake, batch_df, scratch))

    return _ingest_exactly_once(
        feed, lake, "landing", interval, ingest_batch, QUARANTINE, LINE_ID_RANGES
    )


def start_page_landing(
    lake: Lake, responses: DataFrame, interval: TriggerInterval = INGEST_INTERVAL
) -> StreamingQuery:
    """Enrich, clean and ingest posts from search responses. Their ``batch_id`` is the 1-based micro-batch number."""

    def ingest_batch(writer: LandingWriter, batch_df: DataFrame, batch_id: int) -> None:
        writer.land_pages(batch_df, batch_id=batch_id + 1)

    return _ingest_exactly_once(
        responses,
        lake,
        "page_landing",
        interval,
        ingest_batch,
        PAGE_QUARANTINE,
        REJECTED_PAGES,
        LINE_ID_RANGES,
    )
