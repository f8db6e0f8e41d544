"""Compaction of the landing table, where every append adds a small file to each hourly partition it writes to."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.execution import get_shuffle_partitions
from feedmill.operators.ranking import top_k_per_group
from feedmill.schemas import HOUR_COLUMNS
from feedmill.sources.scratch import materialize
from feedmill.sources.tables import Table

TARGET_FILE_BYTES = 128 << 20


def _partition_stats(landing_df: DataFrame, distinct_col: str) -> DataFrame:
    """Count rows, files, bytes and distinct ``distinct_col`` values per partition in a single scan."""
    block_end = F.input_file_block_start() + F.input_file_block_length()
    with_file_info_df = landing_df.withColumns(
        {"file": F.input_file_name(), "block_end": block_end}
    )
    stack_expr = f"stack(2, true, file, block_end, false, string({distinct_col}), 0L) AS (is_file, item, size)"
    return (
        with_file_info_df.selectExpr(*HOUR_COLUMNS, stack_expr)
        .groupBy(*HOUR_COLUMNS, "is_file", "item")
        .agg(F.count("*").alias("rows"), F.max("size").alias("size"))
        .groupBy(*HOUR_COLUMNS)
        .agg(
            F.expr("sum(rows) FILTER (WHERE is_file) AS row_count"),
            F.expr("count_if(is_file) AS file_count"),
            F.expr("sum(size) AS bytes"),
            F.expr("count_if(NOT is_file) AS distinct_count"),
        )
    )


def _repartition_and_deduplicate(
    rows: DataFrame, files_by_hour: Mapping[int, int]
) -> DataFrame:
    """Repartition a day's rows by output file and deduplicate. Duplicates are co-located, avoiding a second shuffle."""
    num_files = F.lit([files_by_hour.get(hour, 1) for hour in range(24)])[F.col("hour")]
    bucketed_df = rows.withColumn(
        "file_number", F.pmod(F.xxhash64("line_id"), num_files)
    )
    bucketed_df = bucketed_df.repartition(
        get_shuffle_partitions(rows.sparkSession), "hour", "file_number"
    )
    return top_k_per_group(
        bucketed_df, ["hour", "file_number", "line_id", "id"], 1, "received_at"
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact small files and remove duplicate rows. Return each partition's row and file counts before and after.

    Redeliveries have their own line ids and are retained. Partitions that are already compact are skipped, and the
    rest are committed one day at a time.
    """
    partition_cols = list(HOUR_COLUMNS)
    target_file_count = F.least(
        "file_count", F.ceil(F.col("bytes") / target_file_bytes)
    )
    before_df = materialize(
        _partition_stats(table.read(), "line_id").withColumn(
            "files_wanted", target_file_count
        )
    )
    compaction_plan: dict[tuple, dict[int, int]] = {}
    for row in before_df.filter(
        "file_count > files_wanted OR row_count > distinct_count"
    ).collect():
        compaction_plan.setdefault((row.year, row.month, row.day), {})[
            row.hour
        ] = row.files_wanted
    for day, files_by_hour in sorted(compaction_plan.items()):
        day_df = table.read([(*day, hour_of_day) for hour_of_day in files_by_hour])
        table.rewrite(
            day_df,
            arrange=partial(_repartition_and_deduplicate, files_by_hour=files_by_hour),
        )

    return (
        before_df.selectExpr(
            *partition_cols, "row_count AS rows_before", "file_count AS files_before"
        )
        .join(_partition_stats(table.read(), "id"), partition_cols)
        .withColumnsRenamed(
            {
                "row_count": "rows_after",
                "distinct_count": "post_count",
                "file_count": "files_after",
            }
        )
        .select(
            *partition_cols,
            "rows_before",
            "rows_after",
            "post_count",
            "files_before",
            "files_after",
        )
    )
