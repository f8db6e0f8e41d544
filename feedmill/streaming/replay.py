"""Replay a stored table through a streaming job, for backfills and test runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmill.operators.execution import repartition_if_small
from feedmill.operators.sequences import RANGE_COLUMN, with_order_range
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import COMPRESSION
from feedmill.streaming.runner import AVAILABLE_NOW, TriggerInterval, run

StartStream = Callable[[Lake, DataFrame, TriggerInterval], StreamingQuery]


class ReplaySource:
    """A file stream source that stages rows partitioned by an integer column and releases partitions on demand."""

    def __init__(self, scratch: Scratch, rows: DataFrame, slice_column: str):
        self._waiting = scratch / "waiting"
        self._arrived = scratch / "arrived"
        self._slice_column = slice_column
        repartition_if_small(rows).write.partitionBy(slice_column).parquet(
            self._waiting.path, compression=COMPRESSION
        )
        self._arrived.make_folder()
        reader = rows.sparkSession.readStream.schema(rows.drop(slice_column).schema)
        self.stream = reader.option("recursiveFileLookup", True).parquet(
            self._arrived.path
        )

    def release(self, slice_id: int) -> None:
        """Move a partition into the stream's input directory, making all of its files visible at once."""
        partition_dir = self._waiting / f"{self._slice_column}={slice_id}"
        if partition_dir.exists():
            partition_dir.move_to(self._arrived / str(slice_id))


def replay(
    lake: Lake, rows: DataFrame, order_column: str, start_stream: StartStream
) -> None:
    """Stream ``rows`` through a job in three batches of ascending ``order_column``, restarting it before the last."""
    with Scratch(lake.spark, "replay") as scratch:
        source = ReplaySource(
            scratch, with_order_range(rows, order_column, ranges=3), RANGE_COLUMN
        )
        source.release(0)
        query = start_stream(lake, source.stream, "100 milliseconds")
        try:
            query.processAllAvailable()
            source.release(1)
            query.processAllAvailable()
        finally:
            query.stop()
        source.release(2)
        run(start_stream(lake, source.stream, AVAILABLE_NOW))
