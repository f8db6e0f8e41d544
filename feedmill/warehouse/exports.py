"""Star schema exports for downstream consumers: a denormalized analysis table and legacy warehouse formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions.columns import size_or_zero, or_empty, or_zero
from feedmill.operators.joins import left_join_on_array, skew_join
from feedmill.operators.reshape import union_by_name
from feedmill.warehouse.layout import StarDimensions

_TWEET_COLUMNS = ("tweet_id", "tweet_date", "who_can_reply")
_USER_COLUMNS = ("user_id", "username", "verified", "user_popularity")
_MEDIA_COLUMNS = ("media_id", "media_type")
_PLACE_COLUMNS = ("place_id", "place_type", "place_country_code")


def denormalize_tweets(star: StarDimensions) -> DataFrame:
    """Join each tweet to every distinct version of its author, media and place attributes.

    Dimensions are projected to the output columns and deduplicated first, which reduces an active author's thousands
    of hourly snapshots to a few rows. Tweets without a place or media, usually the majority, skip those joins.
    """
    tweets = star.tweets.select(
        *_TWEET_COLUMNS, "author_id", "media_ids", "tweet_location"
    )
    places = star.places.select(*_PLACE_COLUMNS).distinct()
    geotagged_tweets = skew_join(
        tweets.filter("tweet_location IS NOT NULL"),
        places,
        {"tweet_location": "place_id"},
        "left",
    )
    tweets = union_by_name(
        [geotagged_tweets, tweets.filter("tweet_location IS NULL")]
    ).distinct()
    return (
        left_join_on_array(
            tweets,
            "media_ids",
            star.media.select(*_MEDIA_COLUMNS).distinct(),
            "media_id",
        )
        .transform(
            skew_join,
            star.users.select(*_USER_COLUMNS).distinct(),
            {"author_id": "user_id"},
            "left",
        )
        .select(*_TWEET_COLUMNS, *_USER_COLUMNS, *_MEDIA_COLUMNS, *_PLACE_COLUMNS)
        .distinct()
    )


def media_match_sums(
    tweets: DataFrame, users: DataFrame, media: DataFrame
) -> DataFrame:
    """Build the user-tweet fact with join fan-out, for reconciliation with warehouses that join raw snapshots.

    In those warehouses, ``num_media`` is the product of the tweet, author and media row counts. Multiplying the counts
    directly gives the same result without materializing the fan-out.
    """
    tweet_counts = tweets.groupBy(
        "tweet_id",
        "author_id",
        or_empty("hashtags_list").alias("hashtags"),
        "media_ids",
    ).count()
    author_counts = users.groupBy("user_id").agg(F.count("*").alias("user_rows"))
    media_counts = media.groupBy("media_id").agg(F.count("*").alias("media_rows"))
    fanout_count = (
        F.col("count") * F.coalesce("user_rows", F.lit(1)) * or_zero("media_rows")
    )
    return (
        left_join_on_array(tweet_counts, "media_ids", media_counts, "media_id")
        .transform(skew_join, author_counts, {"author_id": "user_id"}, "left")
        .groupBy("tweet_id", "user_id", "media_id", "hashtags")
        .agg(
            size_or_zero("hashtags").cast("bigint").alias("num_hashtags"),
            F.sum(fanout_count).alias("num_media"),
        )
        .drop("hashtags")
    )


def narrow_counters(tweets: DataFrame) -> DataFrame:
    """Cast tweet counters to 32-bit integers. Values that overflow become null and increment ``overflow_count``."""
    int_counters = {
        counter: F.col(counter).try_cast("int")
        for counter in schemas.POST_COUNTERS.names
    }
    overflow_count = sum(
        (F.isnotnull(counter) & value.isNull()).cast("int")
        for counter, value in int_counters.items()
    )
    columns = (value.alias(counter) for counter, value in int_counters.items())
    return tweets.select("tweet_id", *columns, overflow_count.alias("overflow_count"))
