"""Geographic reports over geotagged posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import descending, distinct_items, or_zero
from feedmill.functions.posts import MISSING_TEXT
from feedmill.ingest.deliveries import latest_posts
from feedmill.operators.joins import skew_join
from feedmill.operators.ranking import top_k_per_group
from feedmill.schemas import HOUR_COLUMNS

_SPACE = r"[ \t\r\n]*"
_JSON_NUMBER = rf"{_SPACE}-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?{_SPACE}"
_BBOX_PATTERN = rf"\A{_SPACE}\[((?:{_JSON_NUMBER},){{3}}{_JSON_NUMBER})\]{_SPACE}\z"


def top_hashtags_by_country(
    tweets: DataFrame, places: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` hashtags per country by distinct tweets, using each place's latest known country."""
    latest_first = F.struct(*map(descending, HOUR_COLUMNS), "place_country_code")
    country_lookup = (
        places.filter(F.col("place_country_code") != MISSING_TEXT)
        .groupBy(F.col("place_id").alias("tweet_location"))
        .agg(F.min(latest_first)["place_country_code"].alias("country_code"))
    )
    hashtag_counts = (
        skew_join(tweets, country_lookup, ["tweet_location"])
        .select(
            "country_code",
            "tweet_id",
            F.explode(distinct_items("hashtags_list")).alias("hashtag"),
        )
        .groupBy("country_code", "hashtag")
        .agg(F.count_distinct("tweet_id").alias("tweet_count"))
    )
    ranked = top_k_per_group(
        hashtag_counts, ["country_code"], k, F.desc("tweet_count"), "hashtag"
    )
    return ranked.select("country_code", "rank", "hashtag", "tweet_count")


def activity_rollup(landing: DataFrame) -> DataFrame:
    """Roll up geotagged posts, authors, cities and likes at the place, country and world levels."""
    posts = latest_posts(
        landing,
        F.coalesce("place_country_code", F.lit("unknown")).alias("country_code"),
        "place_id",
        "author_id",
        F.when(F.col("place_place_type") == "city", F.col("place_id")).alias("city"),
        or_zero("public_metrics_like_count").alias("likes"),
    )
    return (
        posts.filter("place_id IS NOT NULL")
        .rollup("country_code", "place_id")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'place' WHEN 1 THEN 'country' ELSE 'world' END AS level"
            ),
            F.count("*").alias("post_count"),
            F.count_distinct("author_id").alias("author_count"),
            F.count_distinct("city").alias("city_count"),
            F.sum("likes").alias("like_sum"),
        )
        .fillna("all", ["country_code", "place_id"])
        .selectExpr("level", "* EXCEPT (level)")
    )


def _parse_bbox(column: str) -> Column:
    """Parse a bounding box into coordinate strings; null unless ``column`` is a JSON array of exactly four numbers."""
    return F.split(F.nullif(F.regexp_extract(column, _BBOX_PATTERN, 1), F.lit("")), ",")


def grid_activity(landing: DataFrame) -> DataFrame:
    """Count posts, places and authors per one-degree cell by bounding box centre. Boxes may cross the antimeridian."""
    bounds = {
        side: F.get("box", index).cast("double")
        for index, side in enumerate(("west", "south", "east", "north"))
    }
    return (
        latest_posts(
            landing, _parse_bbox("place_geo_bbox").alias("box"), "place_id", "author_id"
        )
        .withColumns(bounds)
        .filter(
            "abs(west) <= 180 AND abs(east) <= 180 AND -90 <= south AND south <= north AND north <= 90"
        )
        .withColumn("longitude", F.expr("(west + east) / 2 + if(west > east, 180, 0)"))
        .groupBy(
            F.expr("int(floor((south + north) / 2)) AS cell_lat"),
            F.expr(
                "int(floor(if(longitude >= 180, longitude - 360, longitude))) AS cell_lon"
            ),
        )
        .agg(
            F.count("*").alias("post_count"),
            F.count_distinct("place_id").alias("place_count"),
            F.count_distinct("author_id").alias("author_count"),
        )
    )
