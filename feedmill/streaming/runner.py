"""Helpers for starting and stopping streaming queries."""

import signal
import threading
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmill.operators.execution import cached, session_settings
from feedmill.sources.keyed_tables import KeyedTable
from feedmill.sources.lake import Lake
from feedmill.sources.tables import Partition, Table

# Pass this as a job's trigger interval to process all available data and then stop.
AVAILABLE_NOW = None

BATCHES_BETWEEN_TIDYING = 50

TriggerInterval = str | None

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_writer(
    rows: DataFrame, lake: Lake, name: str, interval: TriggerInterval
) -> DataStreamWriter:
    """Create a stream writer that resumes from the checkpoint stored in the lake under ``name``."""
    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    writer = rows.writeStream.queryName(f"{lake.name}_{name}").trigger(**trigger)
    return writer.option("checkpointLocation", lake.progress_folder(name))


def for_each_batch(
    rows: DataFrame,
    lake: Lake,
    name: str,
    interval: TriggerInterval,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that caches each non-empty micro-batch and passes it to ``process_batch`` with its batch ID.

    The last batch may be reprocessed after a restart.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                process_batch(batch_df, batch_id)

    return (
        create_stream_writer(rows, lake, name, interval)
        .foreachBatch(process_cached_batch)
        .start()
    )


def compact_periodically(
    batch_id: int, partitions: Collection[Partition], *tables: Table | KeyedTable
) -> None:
    """Compact the small files left in ``partitions`` by streaming appends, if compaction is due for this batch."""
    if is_compaction_due(batch_id):
        for table in tables:
            if isinstance(table, KeyedTable):
                table.fold(batch_id, partitions)
            else:
                table.merge_small_files(partitions)


def is_compaction_due(batch_id: int) -> bool:
    return (batch_id + 1) % BATCHES_BETWEEN_TIDYING == 0


@contextmanager
def _capture_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. PySpark's own handler would break the interrupted call."""
    stop_requested = threading.Event()
    signals = (
        (signal.SIGINT, signal.SIGTERM)
        if threading.current_thread() is threading.main_thread()
        else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in signals
    }
    try:
        yield stop_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def run(query: StreamingQuery) -> None:
    """Wait for a query to terminate and propagate any failure. On an interrupt, stop the query before raising."""
    with _capture_stop_signals() as stop_requested:
        try:
            while not query.awaitTermination(timeout=1):
                if stop_requested.is_set():
                    raise KeyboardInterrupt
        finally:
            query.stop()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which newly started queries store state in RocksDB instead of on the executor heap."""
    return session_settings(spark, _ROCKSDB_STATE_STORE_CONF)
