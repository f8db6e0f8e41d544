"""Data retention jobs: archive expired hourly partitions and permanently erase user accounts.

The rows to delete from one table depend on other tables, so each job rewrites all its tables atomically. Rerunning
an interrupted job either completes the pending rewrite or restarts from the unmodified tables.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions import utc
from feedmill.ingest.landing import ARRIVALS, LANDING, with_arrival_ids
from feedmill.operators.execution import map_concurrently
from feedmill.operators.joins import skew_join
from feedmill.operators.reshape import union_by_name
from feedmill.schemas import INT, record
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import RewriteRequest, TableSpec, rewrite_atomically
from feedmill.warehouse import layout
from feedmill.warehouse.layout import Warehouse
from feedmill.warehouse.refresh import rebuild_reports

HOURLY_TABLES = (LANDING, *layout.DIMENSION_TABLES)
# The dimension that each append-only fact table references.
FACT_TO_DIMENSION = {
    layout.FACT_TWEET_ENGAGEMENT: layout.DIM_TWEET,
    layout.FACT_USER_ACTIVITY: layout.DIM_USER,
}

# Each archive table has its source table's columns, with one partition per run that archived rows.
ARCHIVE_SPECS = {
    spec: TableSpec("archive", spec.name, record(spec.schema, move=INT), ("move",))
    for spec in (*HOURLY_TABLES, *FACT_TO_DIMENSION)
}


def get_id_column(spec: TableSpec) -> str:
    """Return the name of the table's entity ID column."""
    return "id" if "id" in spec.schema.names else spec.schema.names[0]


def archive_hours_before(warehouse: Warehouse, cutoff: datetime) -> None:
    """Archive hourly partitions that start before ``cutoff``, along with fact rows whose IDs appear only in them.

    Rows are moved to the ``ARCHIVE_SPECS`` tables, and later hours are not rewritten. Arrivals for full days before
    the cutoff are dropped, so streams must already have consumed them. Reports are rebuilt from the remaining data.
    """
    last_expired_hour = (
        cutoff.astimezone(UTC) - timedelta(microseconds=1)
    ).timetuple()[:4]
    tables = {
        spec: warehouse[spec] for spec in (*ARCHIVE_SPECS, *ARCHIVE_SPECS.values())
    }
    run_id = 1 + max(
        (
            prior_id
            for archive in ARCHIVE_SPECS.values()
            for (prior_id,) in tables[archive].files()
        ),
        default=0,
    )
    hours = {spec: set(tables[spec].files()) for spec in HOURLY_TABLES}
    expired_hours = {
        spec: {hour for hour in hours[spec] if hour <= last_expired_hour}
        for spec in HOURLY_TABLES
    }

    def build_archive_request(spec: TableSpec, df: DataFrame) -> RewriteRequest:
        return RewriteRequest(
            tables[ARCHIVE_SPECS[spec]], df.withColumn("move", F.lit(run_id))
        )

    rewrites = []
    for spec, expired in expired_hours.items():
        if expired:
            rewrites += [
                build_archive_request(spec, tables[spec].read(expired)),
                RewriteRequest(tables[spec], tables[spec].read([]), expired),
            ]
    for spec, dim_spec in FACT_TO_DIMENSION.items():
        fact, join_key, expired = (
            tables[spec],
            get_id_column(spec),
            expired_hours[dim_spec],
        )
        if expired:
            expired_ids, retained_ids = (
                tables[dim_spec].read(dim_hours).select(join_key)
                for dim_hours in (expired, hours[dim_spec] - expired)
            )
            ids_to_archive = expired_ids.distinct().join(
                retained_ids.distinct(), join_key, "left_anti"
            )
            partitions = fact.partitions_of(expired_ids) if spec.partition_by else None
            rewrites.append(
                build_archive_request(
                    spec,
                    fact.read(partitions).join(ids_to_archive, join_key, "left_semi"),
                )
            )
            rewrites.append(
                RewriteRequest(
                    fact,
                    fact.read(partitions).join(ids_to_archive, join_key, "left_anti"),
                    partitions or (),
                )
            )
    arrivals = warehouse[ARRIVALS]
    if expired_days := [
        (day,)
        for (day,) in arrivals.files()
        if (day + 1) * utc.DAY <= cutoff.timestamp()
    ]:
        rewrites.append(RewriteRequest(arrivals, arrivals.read([]), expired_days))
    rewrite_atomically(rewrites)
    rebuild_reports(warehouse, warehouse.star())


def get_protected_user_ids(warehouse: Warehouse) -> DataFrame:
    """Return the ``user_id`` of every protected-account row in landing or the user dimension, including duplicates."""
    landing_df = warehouse[LANDING].read().filter("user_protected").select("user_id")
    return landing_df.union(
        warehouse[layout.DIM_USER].read().filter("protected").select("user_id")
    )


def _plan_erasure_rewrite(
    warehouse: Warehouse, spec: TableSpec, ids_by_column: Mapping[str, DataFrame]
) -> RewriteRequest | None:
    """Plan a rewrite of only the affected partitions, deleting rows that match any ID in ``ids_by_column``."""
    table = warehouse[spec]
    matched_df = union_by_name(
        skew_join(table.read(), ids.toDF(name), [name], "left_semi")
        for name, ids in ids_by_column.items()
    )
    if not (partitions := table.partitions_of(matched_df)):
        return None
    retained_df = table.read(
        partitions if spec.partition_by else None,
        with_arrival_ids if spec is ARRIVALS else None,
    )
    for name, ids in ids_by_column.items():
        retained_df = skew_join(retained_df, ids.toDF(name), [name], "left_anti")
    return RewriteRequest(table, retained_df, partitions if spec.partition_by else ())


def erase_users(warehouse: Warehouse, user_ids: DataFrame) -> None:
    """Erase accounts by ``user_id``, along with their posts and any media that no other stored post references.

    This covers landing, its arrivals, the star schema and the reports. Other authors' mentions and retweets are
    retained, as are the raw, quarantine, archive and live tables. Streams must have consumed the arrivals first.
    """
    with Scratch(warehouse.spark, "erasure") as scratch:
        user_ids = scratch.store(user_ids.select("user_id").dropna().distinct())
        tweets_df = warehouse[layout.DIM_TWEET].read()
        landing_df = warehouse[LANDING].read()
        tweet_authors_df = tweets_df.select("tweet_id", "author_id").union(
            landing_df.select("id", "author_id")
        )
        user_tweets_df = skew_join(
            tweet_authors_df, user_ids, {"author_id": "user_id"}, "left_semi"
        )
        tweet_ids = scratch.store(user_tweets_df.select("tweet_id").distinct())
        orphaned_media_ids = scratch.store(
            tweets_df.select("tweet_id", F.explode("media_ids").alias("media_id"))
            .join(tweet_ids.withColumn("erased", F.lit(True)), "tweet_id", "left")
            .groupBy("media_id")
            .agg(F.bool_and(F.isnotnull("erased")).alias("orphaned"))
            .filter("orphaned")
            .drop("orphaned")
        )
        ids_by_table = {
            LANDING: {"id": tweet_ids, "user_id": user_ids},
            ARRIVALS: {"id": tweet_ids, "user_id": user_ids},
            layout.DIM_TWEET: {"tweet_id": tweet_ids},
            layout.FACT_TWEET_ENGAGEMENT: {"tweet_id": tweet_ids},
            layout.DIM_USER: {"user_id": user_ids},
            layout.FACT_USER_ACTIVITY: {"user_id": user_ids},
            layout.DIM_MEDIA: {"media_id": orphaned_media_ids},
        }
        rewrites = map_concurrently(
            warehouse.spark,
            lambda spec: _plan_erasure_rewrite(warehouse, spec, ids_by_table[spec]),
            ids_by_table,
        )
        rewrite_atomically([rewrite for rewrite in rewrites if rewrite])
    rebuild_reports(warehouse, warehouse.star())
