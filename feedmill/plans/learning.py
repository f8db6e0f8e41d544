"""Model training and inference on a dataset's posts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.learning import likes, segments, sentiment, suggestions, topics
from feedmill.plans.inputs import landing_posts, sentiment_labels
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import materialize

# Posts created at or after this timestamp are held out from training.
HOLDOUT_START = datetime(2024, 1, 8, tzinfo=UTC)


def post_sentiment(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Train and save the sentiment model, then return each post's predicted label and its manual label, if any."""
    labels = sentiment_labels(spark, data_dir)
    posts = materialize(
        sentiment.labelled_posts(landing_posts(spark, data_dir), labels, cutoff)
    )
    model = sentiment.train_and_save(Lake.sandbox(spark), posts)
    return sentiment.score(model, posts).select(
        F.col("id").alias("tweet_id"), "split", "label", "predicted"
    )


def predict_likes(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return actual and predicted likes for each original post, on a log scale."""
    return likes.expected_likes(landing_posts(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their profile metrics."""
    return segments.user_segments(landing_posts(spark, data_dir))


def recommend_hashtags(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Recommend five hashtags each author has not used yet, based on usage by similar authors."""
    return suggestions.suggest_hashtags(landing_posts(spark, data_dir), cutoff)


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from post text and return each topic's top terms and daily post counts."""
    return topics.daily_topics(landing_posts(spark, data_dir))
