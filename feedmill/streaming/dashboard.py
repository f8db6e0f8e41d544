"""Compute the five dashboard panels directly from the stream, counting each post, attachment and user once.

The counts are all-time totals, so lookups cannot use partition pruning. The ids already counted are therefore kept
in the state store, where a batch costs one lookup per id it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions import utc
from feedmill.functions.columns import ColumnLike, as_column, or_empty
from feedmill.functions.posts import FOLLOWERS, MISSING_TEXT, popularity_tier
from feedmill.operators.ranking import top_k_per_group
from feedmill.schemas import BIGINT, STRING, record
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import TableSpec
from feedmill.streaming.daily_tables import LIVE_INTERVAL
from feedmill.streaming.runner import (
    TriggerInterval,
    use_rocksdb_state_store,
    create_stream_writer,
    compact_periodically,
)
from feedmill.warehouse.dashboard import TOP_K

LIVE_DASHBOARD = TableSpec(
    "live", "dashboard", record(panel=STRING, label=STRING, value=BIGINT)
)
_RUNNING_TOTALS = TableSpec(
    "live", "dashboard_totals", LIVE_DASHBOARD.schema, key=("panel", "label")
)


def _extract_panel_labels(landing: DataFrame) -> DataFrame:
    """Explode each landing row into one row per panel label it contributes to, with the id to count."""

    def build_entry(
        panel: str, label: ColumnLike, member_col: str, followers_expr: str = "NULL"
    ) -> Column:
        return F.struct(
            F.lit(panel).alias("panel"),
            as_column(label).alias("label"),
            F.col(member_col).alias("member"),
            F.expr(f"bigint({followers_expr}) AS followers"),
        )

    hashtag_entries = F.transform(
        or_empty("hashtags"), lambda hashtag: build_entry("hashtags", hashtag, "id")
    )
    other_entries = F.array(
        build_entry("users", "user_username", "user_username", FOLLOWERS),
        build_entry(
            "weekdays", utc.weekday_name(utc.weekday_number("created_at")), "id"
        ),
        build_entry(
            "media", F.nullif("media_type", F.lit(MISSING_TEXT)), "media_media_key"
        ),
        build_entry("popularity", popularity_tier(FOLLOWERS), "user_id"),
    )
    return landing.select(F.inline(F.concat(hashtag_entries, other_entries))).dropna(
        subset=["label", "member"]
    )


def _get_top_per_panel(df: DataFrame) -> DataFrame:
    return top_k_per_group(
        df, ["panel"], TOP_K, F.desc_nulls_last("value"), "label"
    ).drop("rank")


def start_live_dashboard(
    lake: Lake, landing: DataFrame, interval: TriggerInterval = LIVE_INTERVAL
) -> StreamingQuery:
    """Publish all five panels to ``LIVE_DASHBOARD`` after every batch.

    Values never decrease, so the only top-k candidates are the labels already published and those the batch changed.
    """
    dashboard = lake.open(LIVE_DASHBOARD)
    totals = lake.open(_RUNNING_TOTALS)
    is_ranked = F.col("panel").isin("hashtags", "users")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        value_agg = F.expr(
            "coalesce(sum(value) FILTER (WHERE panel != 'users'), max(value)) AS value"
        )
        with Scratch(lake.spark, "dashboard") as scratch:
            updates_df = scratch.store(
                batch_df.groupBy("panel", "label").agg(value_agg)
            )
            candidates_df = (
                totals.add(batch_id, updates_df.filter("panel != 'users'"), scratch)
                .unionByName(_get_top_per_panel(updates_df.filter("panel = 'users'")))
                .unionByName(dashboard.read())
                .groupBy("panel", "label")
                .agg(F.max("value").alias("value"))
            )
            dashboard.rewrite(
                _get_top_per_panel(candidates_df.filter(is_ranked)).unionByName(
                    candidates_df.filter(~is_ranked)
                )
            )
        compact_periodically(batch_id, (), totals)

    # Unlike dropDuplicates, an aggregation combines a high-volume account's rows before the shuffle. In a stream,
    # current_timestamp is the batch timestamp, even on replay, so it identifies the ids first seen in this batch.
    changes_df = (
        _extract_panel_labels(landing)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("panel", "label", "member")
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            F.max("followers").alias("followers"),
        )
        .filter("is_new OR panel = 'users'")
        .selectExpr("panel", "label", "if(panel = 'users', followers, 1) AS value")
    )
    writer = (
        create_stream_writer(changes_df, lake, "live_dashboard", interval)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    with use_rocksdb_state_store(lake.spark):
        return writer.start()
