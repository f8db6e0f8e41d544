"""Collector and feed monitoring: volume, ingestion lag, duplicate deliveries and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions import utc
from feedmill.functions.columns import distinct_items, size_or_zero, or_empty, or_zero
from feedmill.ingest.landing import get_high_water_mark
from feedmill.ingest.pages import PAGE_STATES, parse_pages
from feedmill.operators.json_leaves import count_json_leaves
from feedmill.operators.medians import compute_median_bounds
from feedmill.sources.scratch import materialize


def delivery_report(landing: DataFrame, late_after_seconds: int = utc.DAY) -> DataFrame:
    """Report duplicate writes, redeliveries, ingestion lag and affected hourly partitions per arrival hour."""
    arrivals = landing.select(
        "id",
        "line_id",
        utc.hour_start("received_at").alias("received_hour"),
        utc.hour_start("created_at").alias("post_hour"),
        utc.seconds_between("created_at", "received_at").alias("lag"),
    )
    lag_histogram = materialize(
        arrivals.groupBy("received_hour", "post_hour", "lag").agg(
            F.count("*").alias("rows"), F.count_distinct("line_id").alias("deliveries")
        )
    )
    hourly_stats = lag_histogram.groupBy("received_hour").agg(
        F.sum("rows").alias("row_count"),
        F.sum("deliveries").alias("delivery_count"),
        F.expr(f"sum(if(lag > {late_after_seconds}, deliveries, 0)) AS late_count"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_distinct("post_hour").alias("partitions_touched"),
    )
    first_arrivals = arrivals.groupBy("id").agg(
        F.min_by("received_hour", "line_id").alias("received_hour")
    )
    return (
        hourly_stats.join(
            compute_median_bounds(
                lag_histogram, ["received_hour"], "lag", "deliveries"
            ),
            "received_hour",
        )
        .join(first_arrivals.groupBy("received_hour").count(), "received_hour", "left")
        .select(
            "received_hour",
            "row_count",
            "delivery_count",
            or_zero("count").alias("first_deliveries"),
            (F.col("delivery_count") - or_zero("count")).alias("redeliveries"),
            "late_count",
            F.col("lower_middle").alias("median_lag_seconds"),
            "max_lag_seconds",
            "partitions_touched",
        )
    )


def collection_yield(pages: DataFrame) -> DataFrame:
    """Count request outcomes, fetched posts and new posts (not on any earlier page) per keyword and day."""
    group_keys = ["keyword", "fetch_date"]
    exploded = parse_pages(pages).select(
        "keyword",
        utc.date_of("fetched_at").alias("fetch_date"),
        "page_id",
        "state",
        F.posexplode_outer("page.data.id").alias("position", "id"),
    )
    # Count each page on its first exploded row, so response bodies are parsed once for both page and post counts.
    is_first_in_page = or_zero("position") == 0
    page_conditions = {
        "page_count": is_first_in_page,
        **{
            f"{state}_pages": is_first_in_page & (F.col("state") == state)
            for state in PAGE_STATES
        },
    }
    posts = exploded.groupBy(*group_keys, "id").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in page_conditions.items()
        ),
        F.count("id").alias("fetches"),
        F.min("page_id").alias("first_page"),
    )
    is_new = F.isnotnull("id") & (
        F.col("first_page") == F.min("first_page").over(Window.partitionBy("id"))
    )
    return (
        posts.withColumn("is_new", is_new)
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in page_conditions),
            F.sum("fetches").alias("post_count"),
            F.count("id").alias("distinct_posts"),
            F.count_if("is_new").alias("new_posts"),
        )
    )


def page_contents(pages: DataFrame) -> DataFrame:
    """Count the entities in each stored response, and the ids referenced by its posts but missing from ``includes``."""
    first_media_sql = (
        "transform(page.data, post -> get(post.attachments.media_keys, 0))"
    )
    lookups = {
        "user": (F.col("page.data.author_id"), "page.includes.users.id"),
        "media": (F.expr(first_media_sql), "page.includes.media.media_key"),
        "place": (F.col("page.data.geo.place_id"), "page.includes.places.id"),
    }
    return parse_pages(pages).select(
        "page_id",
        "keyword",
        "state",
        "page.meta.next_token",
        size_or_zero("page.data").alias("post_count"),
        *(
            size_or_zero(included).alias(f"{name}_count")
            for name, (_, included) in lookups.items()
        ),
        *(
            size_or_zero(
                F.array_except(distinct_items(referenced), or_empty(included))
            ).alias(f"missing_{name}_count")
            for name, (referenced, included) in lookups.items()
        ),
    )


def lines_below_high_water_mark(
    landing: DataFrame, valid_lines: DataFrame
) -> DataFrame:
    """Count lines, posts and lost posts for each batch that an incremental load by high-water mark would skip.

    A post is lost if it is neither in the landing table nor redelivered in a batch above the high-water mark.
    """
    is_new_batch = F.coalesce(
        F.col("batch_id") > get_high_water_mark(landing), F.lit(False)
    )
    deliveries = materialize(valid_lines.groupBy("batch_id", "id").count())
    retained_ids = (
        landing.select("id")
        .union(deliveries.filter(is_new_batch).select("id"))
        .distinct()
    )
    return (
        deliveries.filter(~is_new_batch)
        .join(retained_ids.withColumn("is_safe", F.lit(True)), "id", "left")
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.count("*").alias("post_count"),
            F.count_if(F.isnull("is_safe")).alias("lost_posts"),
        )
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """List each field and JSON type in the feed, when it was seen, and whether the field is in the landing schema."""
    leaves = count_json_leaves(lines, "value", "received_at").withColumnRenamed(
        "documents", "line_count"
    )
    column_name = F.translate("path", ".", "_")
    return leaves.withColumn(
        "is_landed", column_name.isin(schemas.LANDING_FIELDS.names)
    )
