"""Reader for datasets: directories with one ``<table>.parquet`` file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from feedmill import schemas

DATASET_TABLES = {
    "post_archive": schemas.POST,
    "search_pages": schemas.SEARCH_PAGES,
    "feed_lines": schemas.FEED_LINES,
    "landing_posts": schemas.LANDING_POSTS,
    "stored_tweets": schemas.DIM_TWEET,
    "stored_users": schemas.DIM_USER,
    "stored_places": schemas.DIM_PLACE,
    "stored_media": schemas.DIM_MEDIA,
    "stored_engagement": schemas.FACT_TWEET_ENGAGEMENT,
    "stored_activity": schemas.FACT_USER_ACTIVITY,
    "sentiment_labels": schemas.SENTIMENT_LABELS,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(DATASET_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
