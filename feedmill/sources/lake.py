"""A data lake: one root directory for a deployment's tables, models and streaming checkpoints."""

import atexit
import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import SparkSession

from feedmill.sources.files import Location
from feedmill.sources.keyed_tables import KeyedTable
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import Table, TableSpec, to_sql_literal

_sandboxes: list["Lake"] = []


class Lake:
    """A lake whose tables are stored in ``<root>/<layer>/<table>`` and registered as ``<name>_<layer>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "feedmill"):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a lake's name consists of lower-case letters, digits and underscores, not {name!r}"
            )
        self.spark = spark
        self.root = Location(spark, root)
        self.name = name
        self._checked_layers: set[str] = set()

    @classmethod
    def sandbox(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake on shared storage that lasts until :func:`drop_sandboxes` or application exit."""
        scratch = Scratch(spark, "sandbox")
        scratch.remove_at_exit()
        _sandboxes.append(
            lake := cls(spark, scratch.path, f"sandbox_{uuid.uuid4().hex[:12]}")
        )
        return lake

    def table(self, spec: TableSpec) -> Table | KeyedTable:
        """Return a handle to a table that may not exist yet."""
        return (KeyedTable if spec.key else Table)(
            spec, f"{self.name}_{spec.layer}", self.root / spec.layer
        )

    def open(self, spec: TableSpec) -> Table | KeyedTable:
        """Open a table, creating it and its database if needed and syncing the catalog with its files."""
        if spec.layer not in self._checked_layers:
            self._ensure_database(spec.layer)
        return self.table(spec).ensure()

    def _ensure_database(self, layer: str) -> None:
        database = f"{self.name}_{layer}"
        expected_path = (self.root / layer).path
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(expected_path)}"
        )
        registered_path = Location(
            self.spark, unquote(self.spark.catalog.getDatabase(database).locationUri)
        ).path
        if registered_path != expected_path:
            raise ValueError(
                f"database {database} belongs to the lake at {registered_path}; give this lake another name"
            )
        self._checked_layers.add(layer)

    def progress_folder(self, query_name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.root.path}/progress/{query_name}"

    def has_progress(self, query_name: str) -> bool:
        """Return whether the query has a checkpoint directory, meaning it has been started before."""
        return Location(self.spark, self.progress_folder(query_name)).exists()

    def publish_model(self, name: str, save_model: Callable[[str], None]) -> None:
        """Write a new model version with ``save_model``. Readers see it only once it is complete."""
        versions_dir = self.root / f"models/{name}"
        versions_dir.make_folder()
        staging_dir = self.root / f"models/_draft-{uuid.uuid4().hex}"
        save_model(staging_dir.path)
        staging_dir.move_to(versions_dir / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    def newest_model(self, name: str) -> str:
        """Return the path of the model's latest published version."""
        versions = (self.root / f"models/{name}").children()
        if not versions:
            raise FileNotFoundError(
                f"no {name} model has been trained in {self.root.path}"
            )
        return versions[-1].path


class TableCache:
    """Per-job cache of a lake's table handles. Each table is created or recovered on first use."""

    def __init__(self, lake: Lake):
        self.lake, self.spark = lake, lake.spark
        self._tables: dict[TableSpec, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = self.lake.open(spec)
        return self._tables[spec]


@atexit.register
def drop_sandboxes() -> None:
    """Drop this process's sandbox databases. With a persistent catalog, call this before stopping the session."""
    while _sandboxes:
        lake = _sandboxes.pop()
        if lake.spark.sparkContext._jsc is not None:
            for layer in lake._checked_layers:
                lake.spark.sql(f"DROP DATABASE IF EXISTS {lake.name}_{layer} CASCADE")
