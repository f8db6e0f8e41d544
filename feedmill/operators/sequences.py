"""Ordered window operations for skewed keys that may be too large for one task.

A window partitioned by key alone sorts all rows of a hot key in one task. Bucketing the ordering column into
equal-sized ranges limits every (key, range) partition to one range's share of the data. One summary row per partition
is then enough to combine results across range boundaries.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.operators.execution import get_shuffle_partitions

RANGE_COLUMN = "order_range"
RANGES_PER_TASK = 2
MAX_RANGES = 4096


def with_order_range(
    df: DataFrame, order_col: str, ranges: int | None = None
) -> DataFrame:
    """Add ``RANGE_COLUMN``, the zero-based approximate quantile bucket of the numeric column ``order_col``."""
    ranges = ranges or min(
        RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    quantiles = df.approxQuantile(
        order_col, [i / ranges for i in range(1, ranges)], 0.1 / ranges
    )
    boundaries = sorted(set(quantiles))
    if not boundaries:
        return df.withColumn(RANGE_COLUMN, F.lit(0))
    bucketed = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_col,
        outputCol=RANGE_COLUMN,
    ).transform(df)
    return bucketed.withColumn(RANGE_COLUMN, F.col(RANGE_COLUMN).cast("int"))


def add_row_number_by_block(
    df: DataFrame,
    key_cols: Sequence[str],
    block_cols: Sequence[str],
    order_col: str,
    output_col: str,
) -> DataFrame:
    """Number each key's rows from 1, ordered by ``block_cols`` and then ``order_col``, sorting each block separately."""
    preceding_blocks = (
        Window.partitionBy(*key_cols)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*key_cols, *block_cols)
        .count()
        .select(
            *key_cols,
            *block_cols,
            F.coalesce(F.sum("count").over(preceding_blocks), F.lit(0)).alias("_offset")
        )
    )
    position = F.row_number().over(
        Window.partitionBy(*key_cols, *block_cols).orderBy(order_col)
    )
    return df.join(offsets, [*key_cols, *block_cols]).select(
        *df.columns, (F.col("_offset") + position).alias(output_col)
    )


def add_row_number(
    df: DataFrame, key_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add a skew-tolerant ``row_number``, partitioned by non-null ``key_col`` and ordered by numeric ``order_col``."""
    return add_row_number_by_block(
        with_order_range(df, order_col),
        [key_col],
        [RANGE_COLUMN],
        order_col,
        output_col,
    ).drop(RANGE_COLUMN)
