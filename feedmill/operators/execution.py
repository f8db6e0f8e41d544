"""Helpers for controlling Spark caching, partitioning and job concurrency."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

# Below this size Spark packs an input into only a few tasks, regardless of the cost per row or file.
SMALL_INPUT_BYTES = 16 << 20
MAX_TASKS_FOR_SMALL_INPUT = 64

# Maximum number of table partitions that a task may write to when its rows are not shuffled first.
MAX_PARTITIONS_PER_TASK = 16
# Approximate row count at which a key overloads one task. Such a key has around ``_SAMPLED_ROWS`` rows in a sample.
HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is below ``SMALL_INPUT_BYTES``."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) < SMALL_INPUT_BYTES


def _get_small_input_parallelism(rows: DataFrame) -> int:
    return min(
        rows.sparkSession.sparkContext.defaultParallelism, MAX_TASKS_FOR_SMALL_INPUT
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses all cores. Large inputs are not shuffled."""
    return (
        rows.repartition(_get_small_input_parallelism(rows)) if is_small(rows) else rows
    )


def cluster_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by table partition to reduce the number of output files.

    A rebalance splits oversized partitions across tasks. It would also coalesce a small write into a single task, so
    small inputs are repartitioned to one task per core instead.
    """
    if is_small(rows):
        return rows.repartition(_get_small_input_parallelism(rows), *partition_by)
    return rows.hint("rebalance", *partition_by)


def is_clustered(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether every task has rows from only a few table partitions. This scans the partition columns."""
    task_counts = (
        rows.select(F.spark_partition_id().alias("_task"), *partition_by)
        .distinct()
        .groupBy("_task")
        .count()
    )
    return task_counts.filter(F.col("count") > MAX_PARTITIONS_PER_TASK).isEmpty()


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Estimate from a sample whether any key exceeds ``HOT_KEY_ROWS`` rows. Use this only to choose a plan."""
    sample_counts = (
        rows.select(*key)
        .sample(_SAMPLED_ROWS / HOT_KEY_ROWS, seed=0)
        .groupBy(*key)
        .count()
    )
    return not sample_counts.filter(F.col("count") > _SAMPLED_ROWS).isEmpty()


def with_column_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Predicate pushdown inlines a column's expression into each filter, but Catalyst cannot push those past a generator.
    """
    return rows.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration for work started inside the context."""
    previous = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, overlapping planning and commits with task execution."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run different Spark actions concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
