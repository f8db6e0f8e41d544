"""Incremental warehouse refresh from a stream of landing rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from feedmill.ingest.landing import ARRIVALS, LandingWriter, with_arrival_ids
from feedmill.sources.lake import Lake
from feedmill.streaming.intake import start_landing
from feedmill.streaming.replay import StartStream
from feedmill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerInterval,
    for_each_batch,
    is_compaction_due,
    run,
)
from feedmill.warehouse.layout import Warehouse
from feedmill.warehouse.refresh import (
    load_facts_incrementally,
    merge_small_files,
    refresh,
)

REFRESH_INTERVAL = "5 minutes"


def read_landing_stream(
    lake: Lake, reader: DataStreamReader | None = None
) -> DataFrame:
    """Read the lake's landing table as a stream, regardless of which job writes to it."""
    reader = (reader or lake.spark.readStream).schema(ARRIVALS.schema)
    return with_arrival_ids(
        reader.option("recursiveFileLookup", True).parquet(
            lake.open(ARRIVALS).folder.path
        )
    )


def start_refresh(
    lake: Lake, landing: DataFrame, interval: TriggerInterval = REFRESH_INTERVAL
) -> StreamingQuery:
    """Refresh dimensions, facts and the dashboard per batch. Loads skip existing rows, so replays are idempotent."""
    warehouse = Warehouse(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh(warehouse, batch_df)
        if is_compaction_due(batch_id):
            merge_small_files(warehouse, batch_df)

    return for_each_batch(landing, lake, "refresh", interval, process_batch)


def refresh_incrementally(warehouse: Warehouse) -> None:
    """Refresh once with the rows ingested since the last refresh. Lagging facts catch up even without new rows."""
    run(
        start_refresh(
            warehouse.lake, read_landing_stream(warehouse.lake), AVAILABLE_NOW
        )
    )
    load_facts_incrementally(warehouse)


def refresh_from_pages(warehouse: Warehouse, responses: DataFrame) -> None:
    """Run the full pipeline once: ingest posts from raw search responses, then refresh the warehouse."""
    LandingWriter(warehouse.lake).land_pages(responses)
    refresh_incrementally(warehouse)


def run_cycles(
    lake: Lake,
    source_df: DataFrame,
    schedule: Iterable[object],
    start_ingest: StartStream = start_landing,
) -> None:
    """Run the full pipeline in cycles: ingest the available lines or responses, stop, then refresh incrementally.

    One cycle runs each time ``schedule`` yields.
    """
    warehouse = Warehouse(lake)
    for _ in schedule:
        run(start_ingest(lake, source_df, AVAILABLE_NOW))
        refresh_incrementally(warehouse)
