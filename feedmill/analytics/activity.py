"""Posting activity and engagement reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions import utc
from feedmill.functions.posts import (
    FOLLOWERS,
    MEDIA_TYPES,
    WEEKEND,
    engagement,
    has_media,
    restricts_replies,
    popularity_tier,
)
from feedmill.ingest.deliveries import latest_posts
from feedmill.operators.medians import compute_median_bounds
from feedmill.operators.sequences import RANGE_COLUMN, with_order_range
from feedmill.sources.scratch import materialize

HOURS_PER_DAY = 24


def weekday_hour_activity(
    tweets: DataFrame, weekend: Sequence[str] = WEEKEND
) -> DataFrame:
    """Count distinct tweets, authors and limited-reply tweets for all 168 hours of the week, including empty hours."""
    counts = tweets.groupBy(
        utc.weekday_number("tweet_date").alias("day_order"),
        utc.hour_of("tweet_date").alias("hour"),
    ).agg(
        F.count_distinct("tweet_id").alias("tweet_count"),
        F.count_distinct("author_id").alias("author_count"),
        F.count_distinct(
            F.when(restricts_replies("who_can_reply"), F.col("tweet_id"))
        ).alias("limited_reply_count"),
    )
    week_spine = tweets.sparkSession.range(
        len(utc.WEEKDAYS) * HOURS_PER_DAY, numPartitions=1
    ).selectExpr(
        f"int(id DIV {HOURS_PER_DAY} + 1) AS day_order",
        f"int(id % {HOURS_PER_DAY}) AS hour",
    )
    return (
        week_spine.join(counts, ["day_order", "hour"], "left")
        .fillna(0)
        .select(
            utc.weekday_name("day_order").alias("week_day"),
            "day_order",
            "hour",
            utc.is_weekday_in("day_order", weekend).alias("is_weekend"),
            "tweet_count",
            "author_count",
            "limited_reply_count",
        )
    )


def hourly_trend(landing: DataFrame) -> DataFrame:
    """Return a gap-filled hourly series of posts and engagement, with rolling 24-hour totals and day-over-day change.

    The series runs from the first post to the last. Each hour's totals are exploded to the following 24 hours to
    avoid a global window, which would sort all hours in one task.
    """
    hour = utc.period_number("created_at", utc.HOUR).alias("hour")
    posts = latest_posts(landing, hour, engagement().alias("engagement"))
    hourly = materialize(
        posts.groupBy("hour").agg(
            F.count("*").alias("posts"), F.sum("engagement").alias("engagement")
        )
    )
    min_hour, max_hour = hourly.selectExpr(
        "coalesce(min(hour), 0)", "coalesce(max(hour), -1)"
    ).first()

    exploded = hourly.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY)))
    )
    all_hours = landing.sparkSession.range(min_hour, max_hour + 1).selectExpr(
        "id AS hour"
    )
    return (
        exploded.withColumn("hour", F.col("hour") + F.col("age"))
        .filter(F.col("hour") <= max_hour)
        .unionByName(all_hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            F.expr("sum(if(age = 0, posts, 0)) AS post_count"),
            F.expr("sum(if(age = 0, engagement, 0)) AS engagement_sum"),
            F.expr(f"sum(if(age < {HOURS_PER_DAY}, posts, 0)) AS post_count_24h"),
            F.expr(
                f"sum(if(age < {HOURS_PER_DAY}, engagement, 0)) AS engagement_sum_24h"
            ),
            F.expr(f"sum(if(age = {HOURS_PER_DAY}, posts, 0)) AS posts_a_day_ago"),
        )
        .selectExpr(
            f"timestamp_seconds(hour * {utc.HOUR}) AS hour_start",
            "* EXCEPT (hour, posts_a_day_ago)",
            "try_divide(engagement_sum_24h, post_count_24h) AS engagement_per_post_24h",
            f"if(hour >= {min_hour + HOURS_PER_DAY}, post_count - posts_a_day_ago, NULL) AS post_change",
        )
    )


def engagement_by_segment(landing: DataFrame) -> DataFrame:
    """Aggregate engagement by author tier and media type, with subtotals labelled ``all`` and exact medians."""
    group_keys = ["tier", "media_kind"]
    media_type = F.col("media_type")
    impressions = F.col("public_metrics_impression_count")
    media_kind = (
        F.when(~has_media(), "none")
        .when(media_type.isin(*MEDIA_TYPES), media_type)
        .otherwise("other")
    )
    posts = latest_posts(
        landing,
        popularity_tier(FOLLOWERS).alias("tier"),
        media_kind.alias("media_kind"),
        engagement().alias("engagement"),
        F.when(impressions > 0, impressions).alias("impressions"),
    )
    histogram = materialize(
        posts.groupBy(*group_keys, "engagement").agg(
            F.count("*").alias("posts"),
            F.count("impressions").alias("seen_posts"),
            F.sum("impressions").alias("impressions"),
        )
    )
    for column in group_keys:
        histogram = histogram.withColumn(
            column, F.explode(F.array(column, F.lit("all")))
        )

    totals = histogram.groupBy(*group_keys).agg(
        F.expr("sum(posts) AS post_count"),
        F.expr("sum(engagement * posts) AS engagement_sum"),
        F.expr("sum(engagement * seen_posts) / sum(impressions) AS engagement_rate"),
    )
    return totals.join(
        compute_median_bounds(histogram, group_keys, "engagement", "posts"), group_keys
    ).selectExpr(
        *group_keys,
        "post_count",
        "engagement_sum",
        "(double(lower_middle) + upper_middle) / 2 AS median_engagement",
        "engagement_rate",
    )


def like_growth(landing: DataFrame) -> DataFrame:
    """Summarize like count changes across deliveries, for posts with at least two non-null observations."""
    observations = landing.selectExpr(
        "id AS tweet_id", "line_id", "received_at", "public_metrics_like_count AS likes"
    )
    within_range_window = Window.partitionBy("tweet_id", RANGE_COLUMN).orderBy(
        "line_id"
    )
    range_stats = (
        with_order_range(observations.filter("likes IS NOT NULL"), "line_id")
        .distinct()
        .withColumn("step", F.col("likes") - F.lag("likes").over(within_range_window))
        .groupBy("tweet_id", RANGE_COLUMN)
        .agg(
            F.count("*").alias("observations"),
            F.min_by("received_at", "line_id").alias("first_seen"),
            F.max_by("received_at", "line_id").alias("last_seen"),
            F.min_by("likes", "line_id").alias("first_likes"),
            F.max_by("likes", "line_id").alias("last_likes"),
            F.max("step").alias("largest_step"),
            F.count_if(F.col("step") < 0).alias("drops"),
        )
    )
    cross_range_window = Window.partitionBy("tweet_id").orderBy(RANGE_COLUMN)
    hours = utc.micros_between("first_seen", "last_seen") / (utc.HOUR * 1e6)
    return (
        range_stats.withColumn(
            "step_in",
            F.col("first_likes") - F.lag("last_likes").over(cross_range_window),
        )
        .groupBy("tweet_id")
        .agg(
            F.sum("observations").alias("observation_count"),
            F.min_by("first_seen", RANGE_COLUMN).alias("first_seen"),
            F.max_by("last_seen", RANGE_COLUMN).alias("last_seen"),
            F.min_by("first_likes", RANGE_COLUMN).alias("first_likes"),
            F.max_by("last_likes", RANGE_COLUMN).alias("last_likes"),
            F.max(F.greatest("largest_step", "step_in")).alias("largest_step"),
            (F.sum("drops") + F.count_if(F.col("step_in") < 0)).alias("drop_count"),
        )
        .filter("observation_count >= 2")
        .select(
            F.expr("* EXCEPT (largest_step, drop_count)"),
            F.when(
                hours > 0, (F.col("last_likes") - F.col("first_likes")) / hours
            ).alias("likes_per_hour"),
            "largest_step",
            "drop_count",
        )
    )
