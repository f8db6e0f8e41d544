"""Predict a post's likes as a baseline for detecting unusually successful posts."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions import utc
from feedmill.functions.columns import size_or_zero, or_zero
from feedmill.functions.posts import (
    FOLLOWERS,
    QUOTE,
    REPLY,
    RETWEET,
    has_link,
    has_media,
)
from feedmill.ingest.deliveries import latest_posts
from feedmill.learning.holdout import split_at
from feedmill.sources.scratch import materialize

RIDGE_PENALTY = 0.001


def _feature_vector() -> Column:
    """Build audience, content and age features, excluding the post's own engagement metrics. Nulls become 0."""
    numeric_features = [
        *(f"user_public_metrics_{counter}" for counter in schemas.USER_COUNTERS.names),
        utc.seconds_between("created_at", "received_at"),
        F.length("text"),
        size_or_zero("hashtags"),
        size_or_zero("entities_mentions"),
    ]
    boolean_features = [
        F.isnull(FOLLOWERS),
        F.col("user_verified"),
        has_media(),
        F.col("media_type") == "video",
        has_link(REPLY),
        has_link(QUOTE),
    ]
    return F.array(
        *(F.log1p(F.greatest(feature, F.lit(0))) for feature in numeric_features),
        *(or_zero(feature.cast("double")) for feature in boolean_features),
    )


def expected_likes(landing: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``actual`` and ``predicted`` ln(1 + likes) per post, except retweets, whose likes belong to the original.

    Fits a ridge regression to the posts before ``cutoff`` in a single pass, using the normal equation solver.
    """
    posts = latest_posts(
        landing,
        split_at(cutoff).alias("split"),
        F.col("public_metrics_like_count").alias("likes"),
        has_link(RETWEET).alias("is_retweet"),
        _feature_vector().alias("features"),
    )
    originals = posts.filter("likes >= 0 AND NOT is_retweet")
    examples = materialize(
        originals.selectExpr(
            "id AS tweet_id", "split", "log1p(likes) AS actual", "features"
        )
    )
    examples = examples.withColumn("features", array_to_vector(F.col("features")))

    training = examples.filter("split = 'train'")
    if training.isEmpty():
        scored = examples.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="actual", solver="normal", regParam=RIDGE_PENALTY
        )
        scored = regression.fit(training).transform(examples)
    return scored.select(
        "tweet_id",
        "split",
        "actual",
        F.greatest("prediction", F.lit(0.0)).alias("predicted"),
    )
