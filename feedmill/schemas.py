"""Explicit schemas for source payloads and stored tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)
STRING_MAP_ARRAY = ArrayType(MapType(STRING, STRING))


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by ``fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Source payloads, as sent by the search API and the collector.

POST_COUNTERS = record(
    retweet_count=BIGINT,
    reply_count=BIGINT,
    like_count=BIGINT,
    quote_count=BIGINT,
    impression_count=BIGINT,
)
USER_COUNTERS = record(
    followers_count=BIGINT,
    following_count=BIGINT,
    tweet_count=BIGINT,
    listed_count=BIGINT,
)

POST = record(
    id=STRING,
    text=STRING,
    author_id=STRING,
    conversation_id=STRING,
    in_reply_to_user_id=STRING,
    created_at=STRING,
    lang=STRING,
    reply_settings=STRING,
    edit_history_tweet_ids=STRING_ARRAY,
    referenced_tweets=STRING_MAP_ARRAY,
    attachments=record(media_keys=STRING_ARRAY),
    entities=record(mentions=STRING_MAP_ARRAY),
    geo=record(place_id=STRING),
    public_metrics=POST_COUNTERS,
)
USER = record(
    id=STRING,
    name=STRING,
    username=STRING,
    description=STRING,
    location=STRING,
    profile_image_url=STRING,
    pinned_tweet_id=STRING,
    created_at=STRING,
    protected=BOOLEAN,
    verified=BOOLEAN,
    public_metrics=USER_COUNTERS,
)
MEDIA = record(media_key=STRING, type=STRING)
PLACE = record(
    id=STRING,
    name=STRING,
    full_name=STRING,
    country=STRING,
    country_code=STRING,
    place_type=STRING,
    geo=record(type=STRING, bbox=ArrayType(DoubleType())),
)
PAGE = record(
    data=ArrayType(POST),
    includes=record(
        users=ArrayType(USER), media=ArrayType(MEDIA), places=ArrayType(PLACE)
    ),
    meta=record(next_token=STRING),
)
LINE = record(
    POST, batch_id=INT, hashtags=STRING_ARRAY, user=USER, media=MEDIA, place=PLACE
)

# Ingested data and the landing table.

HOUR_PARTITION = record(year=INT, month=INT, day=INT, hour=INT)
HOUR_COLUMNS = tuple(HOUR_PARTITION.names)

SEARCH_PAGES = record(
    page_id=BIGINT,
    run_id=BIGINT,
    keyword=STRING,
    fetched_at=TIMESTAMP,
    status_code=INT,
    body=STRING,
)
DELIVERY = record(line_id=BIGINT, received_at=TIMESTAMP)
FEED_LINES = record(DELIVERY, value=STRING)
SENTIMENT_LABELS = record(label_id=BIGINT, tweet_id=STRING, sentiment=STRING)

# The 44 leaf fields of LINE, flattened with underscore-separated names, in the landing table's column order.
LANDING_FIELDS = record(
    reply_settings=STRING,
    edit_history_tweet_ids=STRING_ARRAY,
    referenced_tweets=STRING_MAP_ARRAY,
    created_at=TIMESTAMP,
    lang=STRING,
    text=STRING,
    conversation_id=STRING,
    author_id=STRING,
    id=STRING,
    batch_id=INT,
    hashtags=STRING_ARRAY,
    attachments_media_keys=STRING_ARRAY,
    public_metrics_retweet_count=BIGINT,
    public_metrics_reply_count=BIGINT,
    public_metrics_like_count=BIGINT,
    public_metrics_quote_count=BIGINT,
    public_metrics_impression_count=BIGINT,
    entities_mentions=STRING_MAP_ARRAY,
    user_profile_image_url=STRING,
    user_pinned_tweet_id=STRING,
    user_location=STRING,
    user_protected=BOOLEAN,
    user_verified=BOOLEAN,
    user_description=STRING,
    user_name=STRING,
    user_id=STRING,
    user_username=STRING,
    user_created_at=STRING,
    user_public_metrics_followers_count=BIGINT,
    user_public_metrics_following_count=BIGINT,
    user_public_metrics_tweet_count=BIGINT,
    user_public_metrics_listed_count=BIGINT,
    media_media_key=STRING,
    media_type=STRING,
    in_reply_to_user_id=STRING,
    geo_place_id=STRING,
    place_name=STRING,
    place_place_type=STRING,
    place_id=STRING,
    place_country_code=STRING,
    place_full_name=STRING,
    place_country=STRING,
    place_geo_type=STRING,
    place_geo_bbox=STRING,
)
LANDING_POSTS = record(DELIVERY, LANDING_FIELDS)

# The star schema.

DIM_TWEET = record(
    record(
        tweet_id=STRING, author_id=STRING, tweet_text=STRING, hashtags_list=STRING_ARRAY
    ),
    POST_COUNTERS,
    record(
        language=STRING,
        tweet_date=TIMESTAMP,
        who_can_reply=STRING,
        media_ids=STRING_ARRAY,
        tweet_location=STRING,
        edit_history_ids=STRING_ARRAY,
    ),
    HOUR_PARTITION,
)
DIM_USER = record(
    record(
        user_id=STRING,
        username=STRING,
        name=STRING,
        profile_description=STRING,
        location=STRING,
        profile_image=STRING,
        pinned_tweet_id=STRING,
        profile_creation_date=STRING,
        protected=BOOLEAN,
        verified=BOOLEAN,
    ),
    USER_COUNTERS,
    record(user_popularity=STRING),
    HOUR_PARTITION,
)
DIM_PLACE = record(
    record(
        place_id=STRING,
        place_name=STRING,
        place_fullname=STRING,
        place_country=STRING,
        place_country_code=STRING,
        place_type=STRING,
    ),
    HOUR_PARTITION,
)
DIM_MEDIA = record(record(media_id=STRING, media_type=STRING), HOUR_PARTITION)

FACT_TWEET_ENGAGEMENT = record(
    tweet_id=STRING,
    like_count=BIGINT,
    retweet_count=BIGINT,
    reply_count=BIGINT,
    quote_count=BIGINT,
    impression_count=BIGINT,
    hashtags_count=BIGINT,
    media_count=BIGINT,
)
FACT_USER_ACTIVITY = record(
    user_id=STRING, tweet_count=BIGINT, followers_count=BIGINT, following_count=BIGINT
)
FACT_USER_TWEETS = record(
    tweet_id=STRING, user_id=STRING, num_hashtags=BIGINT, num_media=BIGINT
)
TOTALS_KEYS = record(tweet_id=STRING, user_id=STRING, place_id=STRING, media_id=STRING)
TOTALS_MEASURES = record(
    count_weekend_tweets=BIGINT,
    count_week_tweets=BIGINT,
    verified_user_count=BIGINT,
    protected_user_count=BIGINT,
    high_popularity_user_count=BIGINT,
    middle_popularity_user_count=BIGINT,
    low_popularity_user_count=BIGINT,
    photo_media_count=BIGINT,
    video_media_count=BIGINT,
    city_count=BIGINT,
    limited_reply_tweet_count=BIGINT,
)
FACT_TOTALS = record(TOTALS_KEYS, TOTALS_MEASURES)
