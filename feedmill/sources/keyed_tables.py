"""Merge-on-read tables for streaming upserts, whose write cost scales with the changes rather than the table size.

Changed rows are appended to a changelog with their batch ID, and readers select the latest version of each key. A batch
computes its changes against the state from earlier batches only, so retries are idempotent.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.execution import cached
from feedmill.operators.joins import prefilter_lookup
from feedmill.schemas import BIGINT, BOOLEAN, record
from feedmill.sources.files import Location
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import Partition, Table, TableSpec


class KeyedTable:
    """A table with one row per non-null key and partition, exposed as a view over the ``<name>_changes`` changelog."""

    def __init__(self, spec: TableSpec, database: str, database_dir: Location):
        self.spec = spec
        self.spark = database_dir.spark
        self.name = f"{database}.{spec.name}"
        log_schema = record(record(batch=BIGINT, removed=BOOLEAN), spec.schema)
        log_spec = replace(
            spec, name=f"{spec.name}_changes", schema=log_schema, sparse=True, key=()
        )
        self.log = Table(log_spec, database, database_dir)
        self._identity = [*spec.key, *spec.partition_by]
        self._values = [
            name for name in spec.schema.names if name not in self._identity
        ]

    def ensure(self) -> "KeyedTable":
        self.log.ensure()
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS {self._newest_in(self.log.name)}"
        )
        return self

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        return self._newest(self.log.read(partitions))

    def read_registered(self) -> DataFrame:
        """Read the current rows through the view registered in the catalog."""
        self.spark.catalog.refreshTable(self.log.name)
        return self.spark.table(self.name)

    def before(
        self,
        batch: int,
        keys_df: DataFrame,
        join_keys: Sequence[str],
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Return the rows matching ``keys_df`` on ``join_keys`` from the snapshot preceding ``batch``."""
        prior_log_df = prefilter_lookup(
            self.log.read(partitions).filter(F.col("batch") < batch), keys_df, join_keys
        )
        return self._newest(prior_log_df).join(
            keys_df.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )

    def record(
        self,
        batch: int,
        changes_df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Upsert rows, treating those whose optional ``removed`` column is true as deletes."""
        is_removed = (
            F.col("removed") if "removed" in changes_df.columns else F.lit(False)
        )
        written_df = self.log.read(partitions).filter(F.col("batch") == batch)
        with cached(
            changes_df.join(written_df, self._identity, "left_anti")
        ) as pending_df:
            if pending_df.count():
                self.log.append(
                    pending_df.withColumns(
                        {"batch": F.lit(batch), "removed": is_removed}
                    )
                )

    def add(
        self,
        batch: int,
        deltas_df: DataFrame,
        scratch: Scratch,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Add ``deltas_df`` to the stored counts and return the updated rows. All-zero rows are deleted."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            return scratch.store(
                df.groupBy(*self._identity).agg(
                    *(F.sum(name).alias(name) for name in self._values)
                )
            )

        deltas_df = sum_by_key(deltas_df)
        totals_df = sum_by_key(
            deltas_df.unionByName(
                self.before(batch, deltas_df, self.spec.key, partitions)
            )
        )
        all_zero = F.greatest(*(F.abs(name) for name in self._values), F.lit(0)) == 0
        self.record(batch, totals_df.withColumn("removed", all_zero), partitions)
        return totals_df

    def fold(self, batch: int, partitions: Collection[Partition] = ()) -> None:
        """Compact fragmented changelog partitions to a snapshot of earlier batches plus changes from ``batch`` on."""
        if not (fragmented := self.log.fragmented(partitions)):
            return
        target_partitions = fragmented if self.spec.partition_by else None
        log_df = self.log.read(target_partitions)
        snapshot_df = self._newest(log_df.filter(F.col("batch") < batch))
        snapshot_df = snapshot_df.withColumns(
            {"batch": F.lit(batch - 1), "removed": F.lit(False)}
        )
        self.log.rewrite(
            log_df.filter(F.col("batch") >= batch)
            .unionByName(snapshot_df)
            .hint("rebalance"),
            target_partitions or (),
        )

    def _newest_in(self, log_table: str) -> str:
        keys_sql = ", ".join(self._identity)
        value_exprs = {name: f"newest.{name} AS {name}" for name in self._values}
        return f"""
            SELECT {", ".join(value_exprs.get(name, name) for name in self.spec.schema.names)}
            FROM (
                SELECT {keys_sql}, max_by(struct(removed, {", ".join(value_exprs)}), batch) AS newest
                FROM {log_table} GROUP BY {keys_sql}
            )
            WHERE NOT newest.removed"""

    def _newest(self, log_df: DataFrame) -> DataFrame:
        return self.spark.sql(self._newest_in("{logged}"), logged=log_df)
