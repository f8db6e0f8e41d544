"""Run feedmill's jobs from a shell or a scheduler."""

import argparse
import inspect
import itertools
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from feedmill import schemas
from feedmill.ingest import compaction, landing, pages, search
from feedmill.ingest.line_ids import with_line_ids
from feedmill.learning import sentiment
from feedmill.operators.reshape import union_by_name
from feedmill.plans.inputs import EXPORTED_TABLES, read_exported_table
from feedmill.plans.registry import discover_queries
from feedmill.session import start_session
from feedmill.sources.lake import Lake
from feedmill.sources.line_files import read_line_files
from feedmill.sources.scratch import Scratch
from feedmill.streaming import authors, intake, posts, windows
from feedmill.streaming.dashboard import start_live_dashboard
from feedmill.streaming.refresh import (
    read_landing_stream,
    refresh_incrementally,
    refresh_from_pages,
    run_cycles,
    start_refresh,
)
from feedmill.streaming.runner import AVAILABLE_NOW, run
from feedmill.warehouse import (
    audit,
    dashboard,
    dimensions,
    facts,
    history,
    layout,
    legacy,
    refresh,
    retention,
    upserts,
)
from feedmill.warehouse.layout import Warehouse

MAX_DISPLAY_ROWS = 100

LINE_STREAMS = {"raw-lines": intake.start_raw_lines, "landing": intake.start_landing}
LANDING_STREAMS = {
    "refresh": start_refresh,
    "dashboard": start_live_dashboard,
    "distinct-posts": posts.start_distinct_posts,
    "reply-latency": posts.start_reply_latency,
    "hourly-activity": windows.start_hourly_activity,
    "trending-windows": windows.start_trending_windows,
    "hashtag-sentiment": windows.start_hashtag_sentiment,
    "current-profiles": authors.start_current_profiles,
    "author-sessions": authors.start_author_sessions,
}


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Each job parameter maps to a CLI option of the same name, which is required unless the parameter has a default.
OPTIONS = {
    "archive": {"help": "Parquet location of raw posts"},
    "responses": {"help": "Parquet location of stored search responses"},
    "feed": {"help": "location of received lines"},
    "feed_format": {
        "choices": ("text", "parquet"),
        "help": "JSON line files, or a table with offsets",
    },
    "landed": {
        "help": "Parquet location of landing rows; the lake's landing table if omitted"
    },
    "labels": {"help": "Parquet location of hand labels"},
    "output": {"help": "folder to create for the result"},
    "as_of": {
        "type": _moment,
        "help": "end of the search period, UTC unless it has an offset",
    },
    "cutoff": {
        "type": _moment,
        "help": "the job takes the posts created before this moment",
    },
    "start": {
        "type": _moment,
        "help": "first moment of arrival to take; the earliest if omitted",
    },
    "end": {
        "type": _moment,
        "help": "moment of arrival to stop before; none if omitted",
    },
    "raw_lake": {"help": "root folder of another lake to take the raw table from"},
    "history_at": {
        "type": _moment,
        "help": "also keep the totals in their history, once, under this scheduled time",
    },
    "users": {"help": "Parquet location of further user_id values to erase"},
    "exports": {
        "help": "folder with stored_tweets.parquet and the other exported tables"
    },
    "keywords": {"nargs": "+", "help": "words to search for"},
    "language": {"help": "language code that posts must have"},
    "days": {"type": int, "help": "length of the search period"},
    "into": {"choices": LINE_STREAMS, "help": "table that the lines go to"},
    "keep": {"choices": LANDING_STREAMS, "help": "what to keep current"},
    "interval": {
        "help": "time between batches, such as '30 seconds'; the job's own default if omitted"
    },
    "until_caught_up": {
        "action": "store_true",
        "help": "process what has arrived, then end",
    },
    "batch_bytes": {"type": int, "help": "most input per batch"},
    "pause": {"type": float, "help": "seconds between cycles"},
    "cycles": {"type": int, "help": "number of cycles; endless if omitted"},
}
DEFAULT_BATCH_BYTES = 100 << 30

JOBS: dict[str, Callable[..., DataFrame | None]] = {}


def job(function: Callable[..., DataFrame | None]) -> Callable[..., DataFrame | None]:
    """Register a function taking a lake and options as a subcommand. Any DataFrame it returns is displayed."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


def _read_responses(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    return reader.schema(schemas.SEARCH_PAGES).parquet(location)


def _read_feed(
    reader: DataFrameReader | DataStreamReader, location: str, feed_format: str
) -> DataFrame:
    if feed_format == "text":
        return read_line_files(reader, location)
    return reader.schema(schemas.FEED_LINES).parquet(location)


def _read_landing(lake: Lake, location: str | None) -> DataFrame:
    if location is None:
        return lake.open(landing.LANDING).read()
    return lake.spark.read.schema(schemas.LANDING_POSTS).parquet(location)


def _stream_reader(lake: Lake, batch_bytes: int) -> DataStreamReader:
    return lake.spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def _run_stream(
    start: Callable,
    lake: Lake,
    rows: DataFrame,
    interval: str | None,
    until_caught_up: bool,
) -> None:
    trigger_kwargs = (
        {"interval": AVAILABLE_NOW}
        if until_caught_up
        else {"interval": interval} if interval else {}
    )
    with suppress(KeyboardInterrupt):
        run(start(lake, rows, **trigger_kwargs))


def _schedule(pause: float, cycles: int | None) -> Iterator[int]:
    for cycle in itertools.islice(itertools.count(), cycles):
        time.sleep(pause if cycle else 0)
        yield cycle


@job
def search_archive(
    lake: Lake,
    archive: str,
    output: str,
    as_of: datetime,
    keywords: Sequence[str] = search.TRACKED_KEYWORDS,
    language: str = "en",
    days: int = 6,
) -> None:
    """Write recent posts that contain a hashtag, one row per post and matching keyword."""
    archive_df = lake.spark.read.schema(schemas.POST).parquet(archive)
    search.keyword_feeds(archive_df, as_of, keywords, language, days).write.parquet(
        output
    )


@job
def collect(lake: Lake, responses: str, output: str) -> None:
    """Convert search responses to enriched posts and write them as JSON lines."""
    pages.collect_to_lines(lake, _read_responses(lake.spark.read, responses), output)


@job
def land_snapshot(lake: Lake, feed: str, feed_format: str = "text") -> None:
    """Overwrite the landing and quarantine tables with the lines of a feed."""
    with Scratch(lake.spark, "lines") as scratch:
        landing.land_snapshot(
            lake,
            with_line_ids(
                lake, _read_feed(lake.spark.read, feed, feed_format), scratch
            ),
        )


@job
def land_new_batches(lake: Lake, feed: str, feed_format: str = "text") -> None:
    """Append batches above the landing table's high-water mark."""
    with Scratch(lake.spark, "lines") as scratch:
        landing.land_new_batches(
            lake,
            with_line_ids(
                lake, _read_feed(lake.spark.read, feed, feed_format), scratch
            ),
        )


@job
def land_raw(
    lake: Lake,
    start: datetime | None = None,
    end: datetime | None = None,
    raw_lake: str | None = None,
) -> None:
    """Backfill missing lines from the raw table into landing, optionally within a time range."""
    source_lake = Lake(lake.spark, raw_lake) if raw_lake else lake
    landing.land_raw_lines(lake, source_lake.table(landing.RAW_LINES), start, end)


@job
def compact_landing(lake: Lake) -> DataFrame:
    """Compact the landing table's small files and remove duplicate rows."""
    return compaction.compact(lake.open(landing.LANDING))


@job
def compact_warehouse(lake: Lake, landed: str | None = None) -> None:
    """Compact the small files that refreshes create in the dimension and fact tables."""
    refresh.merge_small_files(Warehouse(lake), _read_landing(lake, landed))


@job
def describe(lake: Lake) -> DataFrame:
    """Create missing tables, register partitions found on disk, and show every column with its null count."""
    return union_by_name(map(audit.describe, Warehouse(lake).create()))


@job
def load_dimensions(lake: Lake, landed: str | None = None) -> None:
    """Append missing rows to the four dimension tables."""
    dimensions.load_dimensions(Warehouse(lake), _read_landing(lake, landed))


@job
def load_facts(lake: Lake) -> None:
    """Update the four fact tables and publish the dashboard results."""
    warehouse = Warehouse(lake)
    refresh.load_facts(warehouse, warehouse.star())


@job
def refresh_warehouse(
    lake: Lake, landed: str | None = None, history_at: datetime | None = None
) -> DataFrame:
    """Refresh dimensions, facts and dashboard results with newly landed data. Intended for scheduled runs."""
    warehouse = Warehouse(lake)
    if landed is None:
        refresh_incrementally(warehouse)
    else:
        refresh.refresh(warehouse, _read_landing(lake, landed))
    if history_at:
        facts.append_totals_history(
            warehouse, warehouse[layout.FACT_TOTALS].read(), history_at
        )
    return dashboard.read_published_results(warehouse)


@job
def pages_to_dashboard(lake: Lake, responses: str) -> DataFrame:
    """Run the end-to-end pipeline from search responses to the dashboard."""
    warehouse = Warehouse(lake)
    refresh_from_pages(warehouse, _read_responses(lake.spark.read, responses))
    return dashboard.read_published_results(warehouse)


@job
def catch_up(lake: Lake, landed: str | None = None) -> None:
    """Backfill the dimensions after an outage, as if they had been refreshed every five minutes."""
    dimensions.catch_up(Warehouse(lake), _read_landing(lake, landed))


@job
def rebuild_dimensions(lake: Lake, landed: str | None = None) -> None:
    """Rebuild the four dimension tables from landing data only."""
    refresh.rebuild_dimensions(lake, _read_landing(lake, landed))


@job
def merge_latest(lake: Lake, landed: str | None = None) -> None:
    """Upsert tweets and their engagement from each post's latest delivery."""
    warehouse = Warehouse(lake)
    landing_df = _read_landing(lake, landed)
    upserts.merge_tweets(warehouse, landing_df)
    upserts.merge_engagement(warehouse, landing_df)


@job
def profile_history(lake: Lake, landed: str | None = None) -> None:
    """Rebuild the history of author profiles."""
    history.write_profile_history(Warehouse(lake), _read_landing(lake, landed))


@job
def archive_hours(lake: Lake, cutoff: datetime) -> None:
    """Move hourly partitions before the cutoff, and facts that reference only them, to the archive tables."""
    retention.archive_hours_before(Warehouse(lake), cutoff)


@job
def erase_accounts(lake: Lake, users: str | None = None) -> None:
    """Delete accounts observed as protected, and any others specified, along with their posts and attachments."""
    warehouse = Warehouse(lake)
    requested_dfs = (
        [lake.spark.read.schema("user_id string").parquet(users)] if users else []
    )
    retention.erase_users(
        warehouse,
        union_by_name([retention.get_protected_user_ids(warehouse), *requested_dfs]),
    )


@job
def take_over(lake: Lake, exports: str) -> DataFrame:
    """Clean and migrate legacy tables into the warehouse, leaving the source tables unchanged."""
    return legacy.migrate_legacy_tables(
        Warehouse(lake),
        {
            table: read_exported_table(lake.spark, exports, table)
            for table in EXPORTED_TABLES
        },
    )


@job
def check_integrity(lake: Lake) -> DataFrame:
    """Report orphaned, unreferenced and duplicate keys in the star schema."""
    warehouse = Warehouse(lake)
    engagement = warehouse[layout.FACT_TWEET_ENGAGEMENT]
    activity = warehouse[layout.FACT_USER_ACTIVITY]
    return audit.check_referential_integrity(
        warehouse.star(), engagement.read(), activity.read()
    )


@job
def train_sentiment(
    lake: Lake, labels: str, cutoff: datetime, landed: str | None = None
) -> None:
    """Train the sentiment model and save it for the hashtag-sentiment stream."""
    labels_df = lake.spark.read.schema(schemas.SENTIMENT_LABELS).parquet(labels)
    sentiment.train_and_save(
        lake, sentiment.labelled_posts(_read_landing(lake, landed), labels_df, cutoff)
    )


@job
def stream_lines(
    lake: Lake,
    feed: str,
    into: str = "landing",
    feed_format: str = "text",
    interval: str | None = None,
    until_caught_up: bool = False,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> None:
    """Stream incoming lines into the landing table or the raw table."""
    lines_df = _read_feed(_stream_reader(lake, batch_bytes), feed, feed_format)
    _run_stream(LINE_STREAMS[into], lake, lines_df, interval, until_caught_up)


@job
def stream_pages(
    lake: Lake,
    responses: str,
    interval: str | None = None,
    until_caught_up: bool = False,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> None:
    """Stream posts from search responses into the landing table."""
    responses_df = _read_responses(_stream_reader(lake, batch_bytes), responses)
    _run_stream(
        intake.start_page_landing, lake, responses_df, interval, until_caught_up
    )


@job
def stream_landed(
    lake: Lake,
    keep: str,
    interval: str | None = None,
    until_caught_up: bool = False,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> None:
    """Continuously update the warehouse or a live table from the lake's landing table."""
    landing_df = read_landing_stream(lake, _stream_reader(lake, batch_bytes))
    _run_stream(LANDING_STREAMS[keep], lake, landing_df, interval, until_caught_up)


@job
def alternate(
    lake: Lake,
    feed: str,
    feed_format: str = "text",
    pause: float = 300,
    cycles: int | None = None,
) -> None:
    """Alternate between ingesting new lines and refreshing the warehouse."""
    with suppress(KeyboardInterrupt):
        run_cycles(
            lake,
            _read_feed(lake.spark.readStream, feed, feed_format),
            _schedule(pause, cycles),
        )


@job
def stream_dashboard(
    lake: Lake,
    responses: str,
    pause: float = 300,
    cycles: int | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> None:
    """Continuously run the end-to-end pipeline from new search responses to the dashboard."""
    responses_df = _read_responses(_stream_reader(lake, batch_bytes), responses)
    with suppress(KeyboardInterrupt):
        run_cycles(
            lake, responses_df, _schedule(pause, cycles), intake.start_page_landing
        )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        job_parser.add_argument(
            "--lake", required=True, help="root folder of the tables"
        )
        job_parser.add_argument(
            "--lake-name", default="feedmill", help="prefix of the lake's databases"
        )
        _add_options(job_parser, function)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a dataset folder."
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output",
        help="folder to create for the result; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    spark = start_session(command)
    if command == "query":
        result_df = discover_queries()[options["name"]](spark, options["data"])
        if options["output"]:
            result_df.write.parquet(options["output"])
            return
    else:
        result_df = JOBS[command](
            Lake(spark, options.pop("lake"), options.pop("lake_name")), **options
        )
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
