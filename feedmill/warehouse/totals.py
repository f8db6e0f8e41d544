"""Distinct counts of tweets and of the users, attachments and places they reference.

Joining the dimensions would fan out every tweet across its author's snapshots. Instead, each row is mapped to bit
flags for an entity ID. One aggregation combines the flags per ID with a bitwise OR, and another counts them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions import utc
from feedmill.functions.columns import ColumnLike, as_column
from feedmill.functions.posts import WEEKEND, restricts_replies
from feedmill.operators.reshape import conform_to_schema, union_by_name
from feedmill.warehouse.layout import StarDimensions

# Set on tweet IDs and on IDs referenced by a tweet. Only IDs with this flag are counted.
_IN_USE_FLAG = "in_use"
_MEASURES = ("tweet_count", *schemas.TOTALS_MEASURES.names)
_FLAG_MASKS = {
    flag: 1 << position for position, flag in enumerate((_IN_USE_FLAG, *_MEASURES))
}

DAILY_MEASURES = (
    "tweet_count",
    "limited_reply_tweet_count",
    "verified_user_count",
    "high_popularity_user_count",
    "middle_popularity_user_count",
    "low_popularity_user_count",
    "photo_media_count",
    "video_media_count",
    "city_count",
)


def _build_entity_flags(
    entity: str,
    id_column: ColumnLike,
    *constant_flags: str,
    **conditional_flags: Column,
) -> Column:
    """Build an (entity, id, flags) struct, setting all ``constant_flags`` and any ``conditional_flags`` that hold."""
    flags = F.lit(sum(_FLAG_MASKS[flag] for flag in constant_flags))
    for flag, condition in conditional_flags.items():
        flags += F.when(condition, _FLAG_MASKS[flag]).otherwise(0)
    return F.struct(
        F.lit(entity).alias("entity"),
        as_column(id_column).alias("id"),
        flags.alias("flags"),
    )


def _extract_entity_flags(star: StarDimensions, weekend: Sequence[str]) -> DataFrame:
    """Extract entity flags from the dimensions, dated by the tweet date or the snapshot's partition date."""
    tweet_day = utc.date_of("tweet_date").alias("post_date")
    snapshot_day = F.expr(
        "to_date(try_make_timestamp_ntz(year, month, day, 0, 0, 0))"
    ).alias("post_date")
    is_weekend = utc.is_weekday_in(utc.weekday_number("tweet_date"), weekend)
    tier = F.col("user_popularity")
    media_type = F.col("media_type")

    def explode_flags(df: DataFrame, day: Column, *flag_structs: Column) -> DataFrame:
        return df.select(day, F.inline(F.array(*flag_structs)))

    tweet_flags = _build_entity_flags(
        "tweet",
        "tweet_id",
        _IN_USE_FLAG,
        "tweet_count",
        count_weekend_tweets=is_weekend,
        count_week_tweets=~is_weekend,
        limited_reply_tweet_count=restricts_replies("who_can_reply"),
    )
    user_flags = _build_entity_flags(
        "user",
        "user_id",
        verified_user_count=F.col("verified"),
        protected_user_count=F.col("protected"),
        high_popularity_user_count=tier == "High",
        middle_popularity_user_count=tier == "Middle",
        low_popularity_user_count=tier == "Low",
    )
    media_flags = _build_entity_flags(
        "media",
        "media_id",
        photo_media_count=media_type == "photo",
        video_media_count=media_type == "video",
    )
    place_flags = _build_entity_flags(
        "place", "place_id", city_count=F.col("place_type") == "city"
    )
    author_flags = _build_entity_flags("user", "author_id", _IN_USE_FLAG)
    location_flags = _build_entity_flags("place", "tweet_location", _IN_USE_FLAG)
    attachments_df = star.tweets.withColumn("media_id", F.explode("media_ids"))
    return union_by_name(
        [
            explode_flags(
                star.tweets, tweet_day, tweet_flags, author_flags, location_flags
            ),
            explode_flags(
                attachments_df,
                tweet_day,
                _build_entity_flags("media", "media_id", _IN_USE_FLAG),
            ),
            explode_flags(star.users, snapshot_day, user_flags),
            explode_flags(star.media, snapshot_day, media_flags),
            explode_flags(star.places, snapshot_day, place_flags),
        ]
    ).filter("id IS NOT NULL")


def _count_distinct_ids(
    flags_df: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    masks = {
        measure: _FLAG_MASKS[measure] | _FLAG_MASKS[_IN_USE_FLAG]
        for measure in measures
    }
    per_id_df = flags_df.groupBy(*group_by, "entity", "id").agg(
        F.bit_or("flags").alias("flags")
    )
    counts = (
        F.expr(f"count_if(flags & {mask} = {mask})").alias(measure)
        for measure, mask in masks.items()
    )
    return per_id_df.groupBy(*group_by).agg(*counts)


def compute_totals(star: StarDimensions, weekend: Sequence[str] = WEEKEND) -> DataFrame:
    """Compute the single-row totals fact. An ID counts toward a measure if any of its snapshots qualifies."""
    return conform_to_schema(
        _count_distinct_ids(
            _extract_entity_flags(star, weekend), [], schemas.TOTALS_MEASURES.names
        ),
        schemas.FACT_TOTALS,
    )


def daily_totals(star: StarDimensions) -> DataFrame:
    """Compute totals for each day with tweets, using that day's user, attachment and place snapshots."""
    return _count_distinct_ids(
        _extract_entity_flags(star, WEEKEND), ["post_date"], DAILY_MEASURES
    ).filter("tweet_count > 0")
