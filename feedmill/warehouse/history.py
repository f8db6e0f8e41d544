"""User profile history: a Type 2 slowly changing dimension (SCD) built from each author's profile snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.operators.sequences import RANGE_COLUMN, with_order_range
from feedmill.schemas import BIGINT, BOOLEAN, INT, STRING, TIMESTAMP, record
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import TableSpec
from feedmill.warehouse.layout import Warehouse

# A change to any of these fields creates a new version. Counters are excluded because they change constantly.
TRACKED_FIELDS = record(
    username=STRING,
    name=STRING,
    description=STRING,
    location=STRING,
    verified=BOOLEAN,
    protected=BOOLEAN,
)

_VERSION_FIELDS = record(user_id=STRING, version=INT)
_VALIDITY_FIELDS = record(
    valid_from=TIMESTAMP, valid_to=TIMESTAMP, is_current=BOOLEAN, sighting_count=BIGINT
)
PROFILE_HISTORY = TableSpec(
    "dimensions",
    "user_profile_history",
    record(_VERSION_FIELDS, TRACKED_FIELDS, _VALIDITY_FIELDS),
)


def _find_profile_runs(landing: DataFrame) -> DataFrame:
    """Group consecutive identical profile snapshots into runs, numbered from 1 per user and ``line_id`` range."""
    profile = F.struct(
        *(F.col(f"user_{name}").alias(name) for name in TRACKED_FIELDS.names)
    )
    snapshots = landing.select(
        "user_id", "line_id", "received_at", profile.alias("profile")
    )
    user_range_window = Window.partitionBy("user_id", RANGE_COLUMN).orderBy("line_id")
    return (
        with_order_range(snapshots.filter("user_id IS NOT NULL"), "line_id")
        .distinct()
        .withColumn(
            "changed",
            ~F.lag("profile").over(user_range_window).eqNullSafe(F.col("profile")),
        )
        .withColumn("run", F.count_if("changed").over(user_range_window))
        .groupBy("user_id", RANGE_COLUMN, "run", "profile")
        .agg(
            F.min_by("received_at", "line_id").alias("first_seen"),
            F.count("*").alias("sightings"),
        )
    )


def _with_versions(runs: DataFrame) -> DataFrame:
    """Assign version numbers across ranges. A range's first run keeps the prior version if the profile is unchanged."""
    ranges = runs.groupBy("user_id", RANGE_COLUMN).agg(
        F.min_by("profile", "run").alias("opening"),
        F.max_by("profile", "run").alias("closing"),
        F.max("run").alias("runs"),
    )
    user_window = Window.partitionBy("user_id").orderBy(RANGE_COLUMN)
    is_continuation = F.lag("closing").over(user_window).eqNullSafe(F.col("opening"))
    offsets = ranges.withColumn(
        "started", F.col("runs") - is_continuation.cast("int")
    ).select(
        "user_id",
        RANGE_COLUMN,
        (F.sum("started").over(user_window) - F.col("runs")).alias("versions_before"),
    )
    return runs.join(offsets, ["user_id", RANGE_COLUMN]).withColumn(
        "version", F.expr("int(versions_before + run)")
    )


def write_profile_history(warehouse: Warehouse, landing: DataFrame) -> None:
    """Overwrite the history with one row per user and profile version, valid until the next version was first seen."""
    with Scratch(warehouse.spark, "history") as scratch:
        runs = _with_versions(scratch.store(_find_profile_runs(landing)))
        versions = scratch.store(
            runs.groupBy("user_id", "version", "profile").agg(
                F.min_by("first_seen", RANGE_COLUMN).alias("valid_from"),
                F.sum("sightings").alias("sighting_count"),
            )
        )
        end_times = versions.filter("version > 1").selectExpr(
            "user_id", "version - 1 AS version", "valid_from AS valid_to"
        )
        history = versions.join(end_times, ["user_id", "version"], "left")
        warehouse[PROFILE_HISTORY].replace(
            history.selectExpr("*", "profile.*", "valid_to IS NULL AS is_current")
        )
