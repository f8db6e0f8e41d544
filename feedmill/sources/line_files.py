"""Reader for the collector's JSON Lines files, which contain one post per line."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader


def read_line_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines recursively as a batch or stream, with the ``file`` and ``block`` columns used to assign line ids."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_modification_time AS received_at",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value",
    )
