"""Views that deduplicate the landing table (one row per delivery) to the latest state of each post and profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike, distinct_items
from feedmill.operators.latest import get_latest_by_key


def latest_posts(landing_df: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return one row per post, with its ``id`` and the given columns from its latest delivery."""
    return get_latest_by_key(
        landing_df.filter("id IS NOT NULL"), ["id"], "line_id", *columns
    )


def latest_profiles(landing_df: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return one row per ``user_id``, with the given columns from the latest delivery containing the profile."""
    return get_latest_by_key(
        landing_df.filter("user_id IS NOT NULL"), ["user_id"], "line_id", *columns
    )


def post_hashtags(landing_df: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Explode each post's latest delivery into one row per distinct ``hashtag``."""
    posts_df = latest_posts(
        landing_df, distinct_items("hashtags").alias("hashtag"), *columns
    )
    return posts_df.withColumn("hashtag", F.explode("hashtag"))
