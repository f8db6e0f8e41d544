"""Exact medians that, unlike Spark's ``percentile``, avoid collecting all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets are 0.4% wide, so that all 64-bit integers fit in about 22,000 of them.
BUCKETS_PER_LOG_UNIT = 256


def _contains_rank(rank_col: str) -> Column:
    return F.expr(f"_before < {rank_col} AND {rank_col} <= _before + _size")


def compute_median_bounds(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's ``lower_middle`` and ``upper_middle`` values, using ``weight_col`` as the value's frequency.

    Counts per logarithmic bucket locate the median, so only the values in its bucket need sorting. The histogram is
    read twice, and its grouping keys and values must not be null.
    """
    bucket = F.floor(
        F.signum(value_col)
        * F.log1p(F.abs(F.col(value_col).cast("double")))
        * BUCKETS_PER_LOG_UNIT
    )
    bucketed = histogram.select(
        *keys, value_col, F.col(weight_col).alias("_size"), bucket.alias("_bucket")
    )

    group_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum("_size").alias("_size"))
        .withColumn("_total", F.sum("_size").over(group_window))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_bucket")) - F.col("_size"),
        )
        .selectExpr("*", "(_total + 1) DIV 2 AS _lower", "_total DIV 2 + 1 AS _upper")
        .filter(_contains_rank("_lower") | _contains_rank("_upper"))
        .drop("_size")
    )

    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(median_buckets, [*keys, "_bucket"])
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_size").over(running_window) - F.col("_size"),
        )
        .filter(_contains_rank("_lower") | _contains_rank("_upper"))
        .groupBy(*keys)
        .agg(
            F.min(value_col).alias("lower_middle"),
            F.max(value_col).alias("upper_middle"),
        )
    )
