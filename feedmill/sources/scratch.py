"""Intermediate results on shared storage.

Writing a result and reading it back truncates its lineage, protects it from executor loss, and gives the planner
accurate size statistics. All data is written under the directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmill.sources.files import Location, ManagedFolder


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedmill-"))
    return sc.getCheckpointDir()


class Scratch(ManagedFolder):
    """A temporary directory for one computation, removed on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(Location(spark, get_shared_root(spark)), f"feedmill-{label}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in this directory and return a DataFrame that reads it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_measured(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
        """Materialize ``df`` and compute aggregate ``metrics`` in the same pass."""
        observation = Observation()
        named_metrics = {
            f"measure_{index}": metric for index, metric in enumerate(metrics)
        }
        stored_df = self.store(
            df.observe(
                observation,
                *(metric.alias(name) for name, metric in named_metrics.items()),
            )
        )
        values = observation.get
        return stored_df, [values[name] for name in named_metrics]

    def store_counted(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize ``df`` and count its rows. If ``condition`` is given, count only matching rows."""
        stored_df, (count,) = self.store_measured(
            df, F.count("*") if condition is None else F.count_if(condition)
        )
        return stored_df, count


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and keep its files until application exit, so lazy results can still read them."""
    scratch = Scratch(df.sparkSession, "result")
    scratch.remove_at_exit()
    return scratch.store(df)
