"""Parse stored search responses into enriched posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions import text
from feedmill.functions.columns import size_or_zero
from feedmill.ingest import line_ids, lines, wire
from feedmill.operators.sequences import add_row_number
from feedmill.schemas import BIGINT, INT, STRING, record
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import Scratch
from feedmill.sources.tables import TableSpec

PAGE_STATES = ("failed", "unreadable", "empty", "usable")

# Lineage columns: a post's source page and its position in that page.
ORIGIN = record(page_id=BIGINT, position=INT)
COLLECTED_LINE = record(schemas.LINE, ORIGIN)

REJECTED_PAGES = TableSpec(
    "landing", "rejected_pages", record(schemas.SEARCH_PAGES, state=STRING), sparse=True
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed ``page`` and its ``state``, one of ``PAGE_STATES``. Only unparsed pages keep their ``body``."""
    succeeded = F.col("status_code").eqNullSafe(200)
    state = (
        F.when(~succeeded, "failed")
        .when(F.isnull("page"), "unreadable")
        .when(size_or_zero("page.data") == 0, "empty")
        .otherwise("usable")
    )
    parsed = wire.with_page(pages, F.when(succeeded, F.col("body")))
    return parsed.withColumns(
        {"state": state, "body": F.when(F.isnull("page"), F.col("body"))}
    )


def usable_pages(parsed: DataFrame) -> DataFrame:
    """Return the parsed pages that contain posts."""
    return parsed.filter("state = 'usable'")


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return the failed and unreadable pages with their raw bodies."""
    return parsed.filter("state IN ('failed', 'unreadable')").select(
        *REJECTED_PAGES.schema.names
    )


def _lookup_by_id(lookup_name: str, key: Column) -> Column:
    """Return the last matching entry of a page's lookup array. With no match, the out-of-bounds index gives null."""
    reversed_ids = F.col(f"{lookup_name}_backwards")
    index = F.array_size(reversed_ids) - F.array_position(reversed_ids, key)
    return F.get(f"page.includes.{lookup_name}", index.cast("int"))


def with_batch_id(pages: DataFrame) -> DataFrame:
    """Add ``batch_id``, the row number of each page within its collector run."""
    return add_row_number(pages, "run_id", "page_id", "batch_id")


def with_first_line_ids(lake: Lake, pages: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the line id of each usable page's first post. Ids stay the same when a page is ingested again."""
    id_requests = pages.select(
        F.col("fetched_at").alias("received_at"),
        F.lit("").alias("file"),
        "page_id",
        F.size("page.data").alias("lines"),
    )
    return pages.join(
        line_ids.reserve_id_ranges(lake, id_requests, scratch).select(
            "page_id", "first_line_id"
        ),
        "page_id",
    )


def with_origin(lake: Lake, landing: DataFrame) -> DataFrame:
    """Return the landing rows that came from search responses, with the ``ORIGIN`` columns added."""
    positions = F.explode(F.sequence(F.lit(0), F.col("lines").cast("int") - 1))
    origins = (
        lake.open(line_ids.LINE_ID_RANGES)
        .read()
        .filter("file = ''")
        .withColumn("position", positions)
    )
    return landing.join(
        origins.selectExpr("first_line_id + position AS line_id", *ORIGIN.names),
        "line_id",
    )


def enrich(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode usable pages into one row per post, with its ``batch_id``, hashtags, author, first attachment and place.

    Lookups are resolved within each page before it is exploded, which avoids joins and shuffles.
    """

    def with_lookups(post: Column) -> Column:
        return F.struct(
            post.alias("post"),
            _lookup_by_id("users", post["author_id"]).alias("user"),
            _lookup_by_id("media", F.get(post["attachments"]["media_keys"], 0)).alias(
                "media"
            ),
            _lookup_by_id("places", post["geo"]["place_id"]).alias("place"),
        )

    indexed = pages.withColumns(
        {
            "users_backwards": F.reverse("page.includes.users.id"),
            "media_backwards": F.reverse("page.includes.media.media_key"),
            "places_backwards": F.reverse("page.includes.places.id"),
        }
    )
    exploded_posts = F.posexplode(F.transform("page.data", with_lookups)).alias(
        "position", "found"
    )
    return indexed.select(
        "page_id", "fetched_at", "batch_id", *passthrough_cols, exploded_posts
    ).select(
        *ORIGIN.names,
        *passthrough_cols,
        F.col("fetched_at").alias("received_at"),
        *wire.post_columns("found.post"),
        F.col("batch_id").cast("int").alias("batch_id"),
        text.hashtags("found.post.text").alias("hashtags"),
        wire.user_column("found.user"),
        "found.media",
        "found.place",
    )


def json_line() -> Column:
    """Serialise an enriched post as a JSON line. The landing jobs ignore the two extra ``ORIGIN`` fields."""
    return F.to_json(F.struct(*COLLECTED_LINE.names))


def to_landing_layout(pages: DataFrame) -> DataFrame:
    """Convert pages with batch and line ids to landing rows. Rejected rows have a ``reason`` and a JSON ``value``."""
    line_cols = {
        "line_id": F.col("first_line_id") + F.col("position"),
        "value": json_line(),
    }
    landing = lines.to_landing_layout(
        enrich(pages, "first_line_id").withColumns(line_cols)
    )
    return landing.withColumn("value", F.when(F.isnotnull("reason"), F.col("value")))


def collect_to_lines(lake: Lake, responses: DataFrame, output_dir: str) -> None:
    """Write enriched posts as UTF-8 JSON Lines to the new directory ``output_dir`` and quarantine rejected pages."""
    with Scratch(lake.spark, "pages") as scratch:
        parsed = scratch.store(parse_pages(responses))
        lake.open(REJECTED_PAGES).append_missing(rejected_pages(parsed), ["page_id"])
        enrich(with_batch_id(usable_pages(parsed))).select(json_line()).write.text(
            output_dir
        )
