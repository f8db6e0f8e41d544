"""Parse JSON lines into clean, flat landing rows. All transformations are row-wise and support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions import text, utc
from feedmill.functions.columns import or_empty
from feedmill.ingest import wire
from feedmill.operators.reshape import conform_to_schema, flatten


def to_landing_layout(enriched_df: DataFrame) -> DataFrame:
    """Flatten and clean enriched posts, adding a rejection ``reason`` that is null for valid rows."""
    cleaned_df = flatten(enriched_df).withColumns(
        {
            "created_at": utc.parse_wire_time("created_at"),
            "text": text.single_line("text"),
            "user_description": text.single_line("user_description"),
            "referenced_tweets": or_empty("referenced_tweets"),
            "attachments_media_keys": or_empty("attachments_media_keys"),
            "entities_mentions": or_empty("entities_mentions"),
            "place_geo_bbox": F.to_json("place_geo_bbox"),
        }
    )
    reason = F.when(F.isnull("id"), "missing_id").when(
        F.isnull("created_at"), "bad_time"
    )
    return cleaned_df.withColumn("reason", reason)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into the landing columns. Invalid lines keep their raw ``value`` and get a ``reason``."""
    parse_error = F.when(F.col("value").rlike(r"[^ \t\r\n]"), "malformed").otherwise(
        "empty"
    )
    enriched_df = wire.with_line(lines_df, F.col("value")).select(
        *schemas.FEED_LINES.names,
        F.when(F.isnull("line"), parse_error).alias("fault"),
        *wire.post_columns("line"),
        "line.batch_id",
        "line.hashtags",
        wire.user_column("line.user"),
        "line.media",
        "line.place",
    )
    reason = F.coalesce("fault", "reason")
    rejection_cols = {
        "reason": reason,
        "value": F.when(reason.isNotNull(), F.col("value")),
    }
    return to_landing_layout(enriched_df).withColumns(rejection_cols).drop("fault")


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter("reason IS NULL").selectExpr(*schemas.LANDING_POSTS.names)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines unchanged, with a reason of ``empty``, ``malformed``, ``missing_id`` or ``bad_time``."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *schemas.FEED_LINES.names, "reason"
    )


def post_links(landing_df: DataFrame) -> DataFrame:
    """Explode each delivery into one row per referenced post and one per mentioned user."""

    def build_links_struct(kind: str, column: str) -> Column:
        return F.struct(F.lit(kind).alias("link_kind"), F.col(column).alias("links"))

    links_by_kind = F.array(
        build_links_struct("reference", "referenced_tweets"),
        build_links_struct("mention", "entities_mentions"),
    )
    return (
        landing_df.select(
            "line_id", F.col("id").alias("tweet_id"), F.inline(links_by_kind)
        )
        .select(
            "line_id",
            "tweet_id",
            "link_kind",
            F.posexplode("links").alias("position", "link"),
        )
        .filter("link IS NOT NULL")
        .selectExpr(
            "* EXCEPT (link)",
            "link['id'] AS target_id",
            "link['type'] AS reference_type",
            "link['username'] AS username",
            "link['start'] AS start_offset",
            "link['end'] AS end_offset",
        )
    )


def with_archive(landing_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Union landing rows and raw archived posts under the landing schema, tagging each row with its ``source``."""
    flat_archive_df = flatten(archive_df).withColumn(
        "created_at", utc.parse_wire_time("created_at")
    )

    def tag_source(source: str, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, schemas.LANDING_POSTS).select(
            F.lit(source).alias("source"), "*"
        )

    return tag_source("landing", landing_df).unionByName(
        tag_source("archive", flat_archive_df)
    )
