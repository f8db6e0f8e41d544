"""External Parquet tables in the session's catalog. Each table has one writer at a time."""

import json
import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.operators.execution import (
    cluster_for_write,
    has_hot_key,
    is_clustered,
    is_small,
    map_concurrently,
)
from feedmill.operators.joins import prefilter_lookup, skew_join
from feedmill.schemas import INT, record
from feedmill.sources.files import Location, ManagedFolder

# The values of a table's partition columns, all of which are integers.
Partition = tuple[int, ...]
Transform = Callable[[DataFrame], DataFrame]

SMALL_FILE_BYTES = 8 << 20

# Ids and text, which make up most of a lake, compress much better with zstd than with Spark's default codec.
COMPRESSION = "zstd"

# Number of partition levels down to the day.
_LISTING_DEPTH = 3


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Definition of a table. ``layer`` selects its database and its directory in a lake.

    A ``sparse`` table gets only a few rows from each task of a large input, so they are rebalanced before writing.
    ``derived`` partition columns are computed from other columns on write and hidden from readers. A table with
    a ``key`` is a :class:`~feedmill.sources.keyed_tables.KeyedTable`. Appends to a ``coarse`` table usually touch only
    a few partitions; when that holds for a large append, it is written without a shuffle.
    """

    layer: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sparse: bool = False
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    coarse: bool = False


class Table:
    """An external Parquet table with append and overwrite operations for incremental jobs."""

    def __init__(self, spec: TableSpec, database: str, database_dir: Location):
        self.spec = spec
        self.spark = database_dir.spark
        self.name = f"{database}.{spec.name}"
        self.folder = database_dir / spec.name
        self._rewrites = database_dir / f"_rewrites/{spec.name}"
        self._stored_name = f"{self.name}_partitioned" if spec.derived else self.name
        self._stored_schema = record(spec.schema, **dict.fromkeys(spec.derived, INT))

    def ensure(self) -> "Table":
        """Create the table if needed, register existing partitions and recover any interrupted rewrite."""
        dir_existed = self.folder.exists()
        self.folder.make_folder()
        columns_ddl = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}"
            for column in self._stored_schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.spec.partition_by)})"
            if self.spec.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._stored_name} ({columns_ddl}) USING parquet "
            f"{partition_clause} LOCATION {to_sql_literal(self.folder.path)}"
        )
        if self.spec.derived:
            view_query = f"SELECT * EXCEPT ({', '.join(self.spec.derived)}) FROM {self._stored_name}"
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {view_query}")
        if dir_existed:
            self.recover_partitions()
        self._finish_rewrites()
        return self

    def recover_partitions(self) -> None:
        """Register partitions from writes that bypassed the catalog, without modifying their data."""
        if self.spec.partition_by:
            self.spark.catalog.recoverPartitions(self._stored_name)

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        scan_transform: Transform | None = None,
    ) -> DataFrame:
        """Read the table's current files, optionally pruned to ``partitions`` so that other days are not listed.

        Files are listed per day, whereas the catalog would run a task per hourly partition on every scan.
        ``scan_transform`` is applied directly to the scan, where it can access the ``_metadata`` column.
        """
        paths = self._folders_of(partitions)
        if not paths:
            return self._no_rows()
        df = (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        if scan_transform:
            df = scan_transform(df)
        if partitions is not None:
            df = df.filter(build_partition_filter(self.spec.partition_by, partitions))
        return df.drop(*self.spec.derived)

    def read_registered(self) -> DataFrame:
        """Read the table as SQL users see it, including only partitions registered in the catalog."""
        self.spark.catalog.refreshTable(self._stored_name)
        return self.spark.table(self.name)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions of ``df``. Their number grows with the time range, not the data volume."""
        return sorted(
            map(
                tuple,
                self._with_derived(df)
                .select(*self.spec.partition_by)
                .distinct()
                .collect(),
            )
        )

    def files(self) -> dict[Partition, list[str]]:
        """Return the sorted data file names for each partition that has files."""
        files_by_partition: dict[Partition, list[str]] = {}
        for path in sorted(self.read().inputFiles()):
            *segments, name = path.split("/")[-len(self.spec.partition_by) - 1 :]
            files_by_partition.setdefault(
                tuple(int(segment.partition("=")[2]) for segment in segments), []
            ).append(name)
        return files_by_partition

    def missing(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose key does not yet exist in their target partition.

        Pass the ``partitions`` of ``df`` if they are known, to avoid an extra pass over the data.
        """
        if self.spec.partition_by and partitions is None and self._folders_of(None):
            partitions = self.partitions_of(df)
        join_keys = [
            *key_cols,
            *(name for name in self.spec.partition_by if name not in self.spec.derived),
        ]
        existing_df = prefilter_lookup(
            self.read(partitions).select(*join_keys), df, join_keys
        )
        return skew_join(df, existing_df.distinct(), join_keys, "left_anti").select(
            *df.columns
        )

    def missing_versions(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Return the distinct rows :meth:`missing` from a partitioned table, ``clustered`` for :meth:`append`.

        A single shuffle colocates duplicates, clusters rows by partition and splits large partitions into key ranges.
        Deduplication runs in a separate, earlier shuffle only for small inputs or when a hot key would overload a task.
        """
        new_df = self._with_derived(self.missing(df, key_cols, partitions))
        range_cols = [*self.spec.partition_by, *key_cols]
        if is_small(df) or has_hot_key(self._with_derived(df), range_cols):
            deduplicated_df = cluster_for_write(
                new_df.distinct(), self.spec.partition_by
            )
        else:
            deduplicated_df = new_df.repartitionByRange(*range_cols).distinct()
        return deduplicated_df.select(*df.columns)

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append ``df``, matching columns by name and routing each row to its partition.

        Input that is already ``clustered`` by partition is written without a shuffle.
        """
        if self.spec.coarse and not clustered and not is_small(df):
            clustered = is_clustered(self._with_derived(df), self.spec.partition_by)
        self._insert(
            "INTO", self._in_table_order(df) if clustered else self._arranged(df)
        )

    def append_missing(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Append only the rows that are :meth:`missing`, which makes the write idempotent."""
        self.append(self.missing(df, key_cols, partitions))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must not be derived from the table itself."""
        self._insert("OVERWRITE", self._arranged(df), overwrite_mode="STATIC")

    def write_files(self, df: DataFrame) -> None:
        """Append ``df`` directly to the table's directory, without registering new partitions in the catalog."""
        writer = (
            self._arranged(df)
            .write.mode("append")
            .options(compression=COMPRESSION, **_get_isolated_attempt_options())
        )
        writer.partitionBy(*self.spec.partition_by).parquet(self.folder.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._insert("OVERWRITE", self._arranged(df))

    def rewrite(
        self,
        df: DataFrame,
        replaced: Collection[Partition] = (),
        arrange: Transform | None = None,
    ) -> None:
        """Overwrite partitions, or an unpartitioned table, with rows derived from their current contents.

        Spark's overwrite deletes old files before the new ones are in place, so the rows are staged outside the table
        first, and :meth:`ensure` reapplies them if the job is interrupted. Partitions listed in ``replaced`` are
        dropped if ``df`` has no rows for them. ``arrange`` overrides how rows are distributed across files.
        """
        self._complete_rewrite(self._save_rewrite(df, replaced), arrange)

    def merge_small_files(self, partitions: Collection[Partition] = ()) -> None:
        """Compact the given partitions, or an unpartitioned table, if they are fragmented into small files."""
        if fragmented := self.fragmented(partitions):
            self.rewrite(
                self.read(fragmented)
                if self.spec.partition_by
                else self.read().hint("rebalance")
            )

    def fragmented(self, partitions: Collection[Partition] = ()) -> list[Partition]:
        """Return the given partitions whose average file size is small. An unpartitioned table is partition ``()``.

        Larger partitions take more appends to reach the threshold, so the amortized compaction cost is constant.
        """
        candidates = partitions if self.spec.partition_by else [()]
        return [
            partition
            for partition in candidates
            if _is_fragmented(self.folder / self._path_of(partition))
        ]

    def truncate(self) -> None:
        """Delete all rows and keep the table definition. ``TRUNCATE TABLE`` does not support external tables."""
        self.replace(self._no_rows())

    def drop(self) -> None:
        """Drop the table from the catalog if it exists, keeping its data files."""
        if self.spec.derived:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self._stored_name}")

    def _save_rewrite(
        self,
        df: DataFrame,
        replaced: Collection[Partition],
        commit_marker: str | None = None,
    ) -> ManagedFolder:
        """Stage ``df`` and the list of partitions it replaces.

        If a ``commit_marker`` path is given, the rewrite is committed only once that file exists.
        """
        staging_dir = ManagedFolder(self._rewrites, "rewrite")
        self._in_table_order(df).write.parquet((staging_dir / "rows").path)
        (staging_dir / "pending").write_text(
            json.dumps({"replaced": list(replaced), "gate": commit_marker})
        )
        return staging_dir

    def _complete_rewrite(
        self, staging_dir: ManagedFolder, arrange: Transform | None = None
    ) -> None:
        self._apply_rewrite(staging_dir, arrange)
        (staging_dir / "pending").move_to(staging_dir / "applied")
        staging_dir.remove()

    def _finish_rewrites(self) -> None:
        for staging_dir in self._rewrites.children():
            if (staging_dir / "pending").exists() and not (
                staging_dir / "applied"
            ).exists():
                commit_marker = json.loads((staging_dir / "pending").read_text())[
                    "gate"
                ]
                if (
                    commit_marker is None
                    or Location(self.spark, commit_marker).exists()
                ):
                    self._apply_rewrite(staging_dir)
                    (staging_dir / "applied").write_text("")

    def _apply_rewrite(
        self, staging_dir: Location, arrange: Transform | None = None
    ) -> None:
        df = self.spark.read.schema(self.spec.schema).parquet(
            (staging_dir / "rows").path
        )
        self._insert(
            "OVERWRITE",
            self._in_table_order(arrange(df)) if arrange else self._arranged(df),
        )
        if replaced := set(
            map(tuple, json.loads((staging_dir / "pending").read_text())["replaced"])
        ):
            self._drop_partitions(replaced.difference(self.partitions_of(df)))

    def _drop_partitions(self, partitions: set[Partition]) -> None:
        """Empty and unregister partitions. A day with no remaining partitions is emptied in a single overwrite."""
        if not partitions:
            return
        retained_days = {
            partition[:_LISTING_DEPTH] for partition in self.files().keys() - partitions
        }
        for values in {
            p if p[:_LISTING_DEPTH] in retained_days else p[:_LISTING_DEPTH]
            for p in partitions
        }:
            empty_df = self._in_table_order(self._no_rows()).drop(
                *self.spec.partition_by[: len(values)]
            )
            self._insert("OVERWRITE", empty_df, values, "STATIC")
        self.spark.sql(
            f"ALTER TABLE {self._stored_name} DROP IF EXISTS {', '.join(map(self._clause_of, partitions))}"
        )

    def _insert(
        self,
        mode: str,
        df: DataFrame,
        partition: Partition = (),
        overwrite_mode: str = "DYNAMIC",
    ) -> None:
        """Insert through SQL, because ``insertInto`` ignores write options."""
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "compression": COMPRESSION,
            **_get_isolated_attempt_options(),
        }
        clauses = [
            "WITH ({})".format(
                ", ".join(f"'{key}' = '{value}'" for key, value in options.items())
            )
        ]
        if partition:
            clauses.append(self._clause_of(partition))
        df.sparkSession.sql(
            f"INSERT {mode} {self._stored_name} {' '.join(clauses)} SELECT * FROM {{rows}}",
            rows=df,
        )

    def _clause_of(self, values: Partition) -> str:
        return f"PARTITION ({', '.join([*self._path_of(values).split('/'), *self.spec.partition_by[len(values) :]])})"

    def _with_derived(self, df: DataFrame) -> DataFrame:
        derived_cols = {
            name: derive().cast("int") for name, derive in self.spec.derived.items()
        }
        return df.withColumns(derived_cols) if derived_cols else df

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        return self._with_derived(df).selectExpr(
            *(f"`{name}`" for name in self._stored_schema.names)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = self._in_table_order(df)
        if self.spec.partition_by:
            return cluster_for_write(df, self.spec.partition_by)
        return df.hint("rebalance") if self.spec.sparse else df

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).drop("id").to(self.spec.schema)

    def _path_of(self, values: Sequence[int | str]) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self.spec.partition_by, values)
        )

    def _folders_of(self, partitions: Collection[Partition] | None) -> list[str]:
        if not self.spec.partition_by:
            return [self.folder.path]
        if partitions is None:
            return self.folder.glob(self._path_of("*" * _LISTING_DEPTH))
        paths = sorted(
            {self._path_of(partition[:_LISTING_DEPTH]) for partition in partitions}
        )
        return self.folder.glob(f"{{{','.join(paths)}}}") if paths else []


def build_partition_filter(
    partition_cols: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate matching rows in ``partitions``, which may be partition prefixes of equal length."""
    if not partitions:
        return F.lit(False)
    literals = ", ".join(
        to_sql_literal("/".join(map(str, partition))) for partition in partitions
    )
    return F.expr(
        f"concat_ws('/', {', '.join(partition_cols[: len(min(partitions))])}) IN ({literals})"
    )


class RewriteRequest(NamedTuple):
    """Arguments for one :meth:`Table.rewrite` call."""

    table: Table
    rows: DataFrame
    replaced: Collection[Partition] = ()


def rewrite_atomically(requests: Sequence[RewriteRequest]) -> None:
    """Rewrite several tables as one all-or-nothing operation. The new rows may be derived from any of the tables.

    A single marker file commits the rewrites once all are staged. After an interruption, each table completes its
    own committed rewrite when it is next opened.
    """
    if not requests:
        return
    spark = requests[0].table.spark
    marker_dir = ManagedFolder(requests[0].table._rewrites, "gate")
    commit_marker = marker_dir / "open"
    staging_dirs = map_concurrently(
        spark,
        lambda req: req.table._save_rewrite(*req[1:], commit_marker.path),
        requests,
    )
    commit_marker.write_text("")
    map_concurrently(
        spark,
        lambda pair: pair[0].table._complete_rewrite(pair[1]),
        zip(requests, staging_dirs),
    )
    marker_dir.remove()


def _is_fragmented(directory: Location) -> bool:
    file_count, total_bytes = directory.usage()
    return file_count > 1 + total_bytes // SMALL_FILE_BYTES


def _get_isolated_attempt_options() -> dict[str, str]:
    """Return write options with a random attempt id, giving the write its own attempt directory.

    With the shared default directory, a write would also commit files left behind by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbelow(1 << 31))}


def to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
