"""Jobs that load, maintain and query the star schema."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions import utc
from feedmill.functions.columns import or_zero
from feedmill.ingest import landing
from feedmill.operators.execution import run_concurrently
from feedmill.operators.reshape import stringify_arrays, union_by_name
from feedmill.plans.inputs import (
    SEED_TABLES,
    EXPORTED_TABLES,
    ids_before_and_after,
    create_sandbox_lake,
    seed_landing_table,
    landing_posts,
    search_pages,
    read_exported_table,
    read_exported_star,
    create_sandbox_warehouse,
)
from feedmill.schemas import HOUR_COLUMNS
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import materialize
from feedmill.sources.tables import TableSpec
from feedmill.streaming.refresh import refresh_from_pages
from feedmill.warehouse import (
    audit,
    dashboard,
    dimensions,
    exports,
    facts,
    history,
    layout,
    legacy,
    refresh,
    retention,
    totals,
    upserts,
)
from feedmill.warehouse.dimensions import DIMENSIONS, Dimension
from feedmill.warehouse.layout import Warehouse

ARCHIVE_CUTOFF = datetime(2023, 12, 30, 18, tzinfo=UTC)


def _load_and_report_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir, dimension.table)
    return stringify_arrays(
        dimensions.load_dimension(warehouse, dimension, landing_posts(spark, data_dir))
    )


def load_dim_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tweet dimension from landing and return the appended rows, with arrays as comma-separated strings."""
    return _load_and_report_dimension(spark, data_dir, dimensions.TWEET)


def load_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly profile snapshots with their popularity tier and return the appended rows."""
    return _load_and_report_dimension(spark, data_dir, dimensions.USER)


def load_dim_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the places referenced by each hour's posts and return the appended rows."""
    return _load_and_report_dimension(spark, data_dir, dimensions.PLACE)


def load_dim_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each post's first attachment into the hourly media dimension and return the appended rows."""
    return _load_and_report_dimension(spark, data_dir, dimensions.MEDIA)


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four dimensions from landing and report hourly row counts before and after the load."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *layout.DIMENSION_TABLES)
    dimensions.load_dimensions(warehouse, landing_posts(spark, data_dir))
    rows_before = F.count_if(~F.col("after"))
    rows_after = F.count_if("after")
    return (
        ids_before_and_after(warehouse, data_dir)
        .groupBy("dimension", *HOUR_COLUMNS)
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_added"),
            rows_after.alias("rows_after"),
        )
    )


def catch_up_missed_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dimensions as if refreshed every five minutes; report what was loaded and when, per ID and hour."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *layout.DIMENSION_TABLES)
    return dimensions.catch_up(warehouse, landing_posts(spark, data_dir))


def load_fact_tweet_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append metrics for new tweets to the engagement fact table and return the appended rows."""
    fact_table = create_sandbox_warehouse(
        spark, data_dir, layout.FACT_TWEET_ENGAGEMENT
    )[layout.FACT_TWEET_ENGAGEMENT]
    new_rows_df = materialize(
        facts.get_new_tweet_engagement(
            fact_table, read_exported_table(spark, data_dir, layout.DIM_TWEET)
        )
    )
    fact_table.append(new_rows_df)
    return new_rows_df


def load_fact_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append profile metrics for new users to the activity fact table and return the appended rows."""
    fact_table = create_sandbox_warehouse(spark, data_dir, layout.FACT_USER_ACTIVITY)[
        layout.FACT_USER_ACTIVITY
    ]
    new_rows_df = materialize(
        facts.get_new_user_activity(
            fact_table, read_exported_table(spark, data_dir, layout.DIM_USER)
        )
    )
    fact_table.append(new_rows_df)
    return new_rows_df


def _read_tweets_users_and_media(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_exported_table(spark, data_dir, table)
        for table in (layout.DIM_TWEET, layout.DIM_USER, layout.DIM_MEDIA)
    ]


def build_fact_user_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the fact table that links tweets to their known authors and attachments."""
    fact_table = Lake.sandbox(spark).open(layout.FACT_USER_TWEETS)
    fact_table.replace(
        facts.build_user_tweets(*_read_tweets_users_and_media(spark, data_dir))
    )
    return fact_table.read()


def build_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the single-row totals fact table."""
    fact_table = Lake.sandbox(spark).open(layout.FACT_TOTALS)
    fact_table.replace(totals.compute_totals(read_exported_star(spark, data_dir)))
    return fact_table.read()


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four fact tables and the dashboard from the stored dimensions and report row counts per fact."""
    exported_facts = [table for table in layout.FACT_TABLES if table in EXPORTED_TABLES]
    warehouse = create_sandbox_warehouse(spark, data_dir, *exported_facts)
    refresh.load_facts(warehouse, read_exported_star(spark, data_dir))

    def count_rows(table: TableSpec, df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            f"'{table.name.removeprefix('fact_')}' AS fact", f"count(*) AS {alias}"
        )

    count_dfs = [
        count_rows(table, read_exported_table(spark, data_dir, table), "before")
        for table in exported_facts
    ]
    count_dfs += [
        count_rows(table, warehouse[table].read(), "after")
        for table in layout.FACT_TABLES
    ]
    rows_before = or_zero(F.sum("before"))
    rows_after = F.sum("after")
    return (
        union_by_name(count_dfs)
        .groupBy("fact")
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_written"),
            rows_after.alias("rows_after"),
        )
    )


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the periodic refresh from landing to dashboard, and return all five dashboard results."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *EXPORTED_TABLES)
    refresh.refresh(warehouse, landing_posts(spark, data_dir))
    return dashboard.read_published_results(warehouse)


def pages_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw search responses to the dashboard and return the top hashtags."""
    warehouse = Warehouse(Lake.sandbox(spark))
    refresh_from_pages(warehouse, search_pages(spark, data_dir))
    return warehouse[dashboard.TOP_HASHTAGS].read()


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags in the stored tweets."""
    return dashboard.HASHTAGS.compute(
        read_exported_table(spark, data_dir, layout.DIM_TWEET)
    )


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stored usernames by follower count."""
    return dashboard.USERS.compute(
        read_exported_table(spark, data_dir, layout.DIM_USER)
    )


def tweets_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored tweet rows by day of the week."""
    return dashboard.WEEKDAYS.compute(
        read_exported_table(spark, data_dir, layout.DIM_TWEET)
    )


def media_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored media rows by type."""
    return dashboard.MEDIA.compute(
        read_exported_table(spark, data_dir, layout.DIM_MEDIA)
    )


def popularity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored user snapshots by popularity tier."""
    return dashboard.POPULARITY.compute(
        read_exported_table(spark, data_dir, layout.DIM_USER)
    )


def distinct_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct attachments per media type and distinct users per popularity tier, alongside row counts."""
    media_df = read_exported_table(spark, data_dir, layout.DIM_MEDIA)
    users_df = read_exported_table(spark, data_dir, layout.DIM_USER)
    return dashboard.compute_distinct_counts(media_df, users_df)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures of the totals fact table for each day."""
    return totals.daily_totals(read_exported_star(spark, data_dir))


def totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions incrementally by ingestion date and return a snapshot of the totals after each load."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *layout.DIMENSION_TABLES)
    landing_df = landing_posts(spark, data_dir)
    for (epoch_day,) in sorted(
        landing_df.select(utc.period_number("received_at", utc.DAY))
        .distinct()
        .collect()
    ):
        day_start = datetime.fromtimestamp(epoch_day * utc.DAY, UTC)
        day_filter = (F.col("received_at") >= day_start) & (
            F.col("received_at") < day_start + timedelta(days=1)
        )
        dimensions.load_dimensions(warehouse, landing_df.filter(day_filter))
        facts.append_totals_history(
            warehouse, totals.compute_totals(warehouse.star()), day_start
        )
    history_df = warehouse[layout.TOTALS_HISTORY].read()
    return history_df.select(
        utc.date_of("refreshed_at").alias("refresh_date"), *history_df.columns[1:]
    )


def archive_old_hours(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive hourly partitions before the cutoff and report archived and retained counts per table."""
    warehouse = create_sandbox_lake(spark, data_dir)
    retention.archive_hours_before(warehouse, cutoff)

    def build_report(table: TableSpec) -> DataFrame:
        hour_expr = (
            f"struct({', '.join(HOUR_COLUMNS)})"
            if table in retention.HOURLY_TABLES
            else "int(NULL)"
        )
        columns = (f"{retention.get_id_column(table)} AS id", f"{hour_expr} AS hour")
        archived_df = (
            warehouse[retention.ARCHIVE_SPECS[table]]
            .read()
            .selectExpr(*columns, "false AS kept")
        )
        return archived_df.union(
            warehouse[table].read().selectExpr(*columns, "true")
        ).selectExpr(
            f"'{SEED_TABLES[table]}' AS table_name",
            "count_if(NOT kept) AS rows_archived",
            "count_if(kept) AS rows_kept",
            "count(DISTINCT id) - count(DISTINCT id) FILTER (WHERE kept) AS ids_gone",
            "count(DISTINCT hour) FILTER (WHERE NOT kept) AS partitions_archived",
            "count(DISTINCT hour) FILTER (WHERE kept) AS partitions_kept",
        )

    return union_by_name(map(build_report, SEED_TABLES))


def erase_protected_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase every account ever marked as protected and report deletions for each table that can hold user data."""
    warehouse = create_sandbox_lake(spark, data_dir)
    retention.erase_users(warehouse, retention.get_protected_user_ids(warehouse))

    def build_report(table: TableSpec) -> DataFrame:
        id_expr = f"{retention.get_id_column(table)} AS id"
        before_df = read_exported_table(spark, data_dir, table).selectExpr(
            id_expr, "1 AS before", "0 AS after"
        )
        counts_df = (
            before_df.union(warehouse[table].read().selectExpr(id_expr, "0", "1"))
            .groupBy("id")
            .sum()
        )
        return counts_df.toDF("id", "before", "after").selectExpr(
            f"'{SEED_TABLES[table]}' AS table_name",
            "coalesce(sum(before), 0) AS rows_before",
            "coalesce(sum(before - after), 0) AS rows_removed",
            "coalesce(sum(after), 0) AS rows_after",
            "count_if(after < before) AS ids_removed",
        )

    return union_by_name(
        build_report(table) for table in SEED_TABLES if table is not layout.DIM_PLACE
    )


def clean_legacy_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored tables to a clean warehouse and report rejected, repaired and duplicate rows."""
    exported_dfs = {
        table: read_exported_table(spark, data_dir, table) for table in EXPORTED_TABLES
    }
    report_df = legacy.migrate_legacy_tables(
        Warehouse(Lake.sandbox(spark)), exported_dfs
    )
    return report_df.replace(
        {table.name: name for table, name in EXPORTED_TABLES.items()},
        subset="table_name",
    )


def create_and_describe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the databases and tables, restore the stored rows, and describe every restored column."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *EXPORTED_TABLES)
    warehouse.create()
    return union_by_name(audit.describe(warehouse[table]) for table in EXPORTED_TABLES)


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tweet dimension over existing partition directories and summarize each recovered partition."""
    lake = Lake.sandbox(spark)
    lake.table(layout.DIM_TWEET).write_files(
        read_exported_table(spark, data_dir, layout.DIM_TWEET)
    )
    return (
        lake.open(layout.DIM_TWEET)
        .read_registered()
        .groupBy(*HOUR_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("tweet_id").alias("tweet_count"),
            F.min("tweet_date").alias("first_tweet_date"),
            F.max("tweet_date").alias("last_tweet_date"),
        )
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the landing table, fully rebuild the dimensions from it and report their sizes."""
    lake = Lake.sandbox(spark)
    exported_dfs = {
        table: read_exported_table(spark, data_dir, table)
        for table in layout.DIMENSION_TABLES
    }
    landing_table, _ = run_concurrently(
        spark,
        lambda: seed_landing_table(lake, data_dir),
        lambda: Warehouse(lake).restore(exported_dfs),
    )

    landing_table.truncate()
    landing_table.append(landing.with_post_hour(landing_posts(spark, data_dir)))
    rebuilt_warehouse = refresh.rebuild_dimensions(lake, landing_table.read())
    return union_by_name(
        ids_before_and_after(rebuilt_warehouse, data_dir, [dimension]).selectExpr(
            f"'{dimension.name}' AS dimension",
            "count_if(NOT after) AS dropped_rows",
            "count_if(after) AS row_count",
            "count(DISTINCT id) FILTER (WHERE after) AS id_count",
            f"count(DISTINCT {', '.join(HOUR_COLUMNS)}) FILTER (WHERE after) AS partition_count",
        )
        for dimension in DIMENSIONS
    )


def upsert_tweet_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's latest metrics into the engagement fact table and return it with each row's merge action."""
    warehouse = create_sandbox_warehouse(spark, data_dir, layout.FACT_TWEET_ENGAGEMENT)
    actions_df = upserts.merge_engagement(warehouse, landing_posts(spark, data_dir))
    return (
        warehouse[layout.FACT_TWEET_ENGAGEMENT]
        .read()
        .join(actions_df, "tweet_id", "left")
        .fillna({"action": "kept"})
    )


def upsert_tweet_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's latest record into the tweet dimension and report retained and replaced rows per hour."""
    warehouse = create_sandbox_warehouse(spark, data_dir, layout.DIM_TWEET)
    merged_df = upserts.merge_tweets(warehouse, landing_posts(spark, data_dir))
    dfs_by_state = {
        "before": read_exported_table(spark, data_dir, layout.DIM_TWEET),
        "merged": merged_df,
        "after": warehouse[layout.DIM_TWEET].read(),
    }
    rows_before, posts_merged, rows_after = (
        F.count_if(F.col("state") == state) for state in dfs_by_state
    )
    return (
        union_by_name(
            df.withColumn("state", F.lit(state)) for state, df in dfs_by_state.items()
        )
        .groupBy(*HOUR_COLUMNS)
        .agg(
            (rows_after - posts_merged).alias("rows_kept"),
            (rows_before + posts_merged - rows_after).alias("rows_replaced"),
            posts_merged.alias("posts_merged"),
            rows_after.alias("rows_after"),
            F.expr(
                "coalesce(sum(like_count) FILTER (WHERE state = 'after'), 0) AS like_sum"
            ),
        )
    )


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each author's profile history with validity intervals (SCD Type 2)."""
    warehouse = Warehouse(Lake.sandbox(spark))
    history.write_profile_history(warehouse, landing_posts(spark, data_dir))
    return warehouse[history.PROFILE_HISTORY].read()


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned, unreferenced and duplicate keys for each relationship in the stored star schema."""
    engagement_df = read_exported_table(spark, data_dir, layout.FACT_TWEET_ENGAGEMENT)
    activity_df = read_exported_table(spark, data_dir, layout.FACT_USER_ACTIVITY)
    return audit.check_referential_integrity(
        read_exported_star(spark, data_dir), engagement_df, activity_df
    )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored tweets by joining their authors, attachments and places."""
    return exports.denormalize_tweets(read_exported_star(spark, data_dir))


def media_match_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-tweet fact with media sums inflated by snapshot join fan-out, for legacy reconciliation."""
    return exports.media_match_sums(*_read_tweets_users_and_media(spark, data_dir))


def narrow_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the stored tweet counters to 32-bit integers and report the overflow count."""
    return exports.narrow_counters(
        read_exported_table(spark, data_dir, layout.DIM_TWEET)
    )
