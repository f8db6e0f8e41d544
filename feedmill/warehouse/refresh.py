"""End-to-end warehouse refresh jobs, from landing to dashboard."""

from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from feedmill.operators.execution import (
    cached,
    is_small,
    map_concurrently,
    run_concurrently,
)
from feedmill.schemas import HOUR_COLUMNS
from feedmill.sources.bookmarks import Bookmark
from feedmill.sources.lake import Lake
from feedmill.sources.tables import Partition, build_partition_filter
from feedmill.warehouse import dashboard, layout
from feedmill.warehouse.dimensions import (
    DIMENSIONS,
    TWEET,
    Dimension,
    load_dimensions,
    get_affected_hours,
)
from feedmill.warehouse.facts import append_facts, replace_facts
from feedmill.warehouse.layout import StarDimensions, Warehouse

# Descriptive dimension columns that are not used by any fact or dashboard query.
_UNREPORTED_COLUMNS = (
    "tweet_text",
    "edit_history_ids",
    "name",
    "profile_description",
    "location",
    "profile_image",
)


@contextmanager
def _cache_small_dimensions(star: StarDimensions) -> Iterator[StarDimensions]:
    """Cache small dimensions so they are read once. Large ones are cheaper to scan per query with column pruning."""
    with ExitStack() as stack:
        pruned_dfs = (df.drop(*_UNREPORTED_COLUMNS) for df in star)
        yield StarDimensions(
            *(
                stack.enter_context(cached(df)) if is_small(df) else df
                for df in pruned_dfs
            )
        )


def _filter_by_periods(
    star: StarDimensions, periods: Collection[Partition]
) -> StarDimensions:
    """Filter the dimensions to the given hours or days, pruning all other partitions."""
    return StarDimensions(
        *(df.filter(build_partition_filter(HOUR_COLUMNS, periods)) for df in star)
    )


def rebuild_reports(warehouse: Warehouse, star: StarDimensions) -> None:
    """Rebuild the user-tweet fact, the totals fact and the dashboard from the given dimensions."""
    with _cache_small_dimensions(star) as star:
        map_concurrently(
            warehouse.spark,
            lambda step: step(warehouse, star),
            (replace_facts, dashboard.publish),
        )


def load_facts(warehouse: Warehouse, star: StarDimensions) -> None:
    """Load all four fact tables and the dashboard from the full dimensions."""
    with _cache_small_dimensions(star) as star:
        steps = (append_facts, replace_facts, dashboard.publish)
        map_concurrently(warehouse.spark, lambda step: step(warehouse, star), steps)


def load_facts_incrementally(warehouse: Warehouse) -> None:
    """Like :func:`load_facts`, but for changes to the stored dimensions since the last successful run.

    Append-only facts are loaded from the changed hours and the dashboard is recomputed for the changed days. If
    nothing has changed, nothing is read or written.
    """
    tables = [warehouse[spec] for spec in layout.DIMENSION_TABLES]
    bookmark = Bookmark(warehouse.lake, "facts", tables)
    if bookmark.is_current:
        return
    changed_hours = bookmark.changed(*tables)
    changed_days = {hour[: len(dashboard.DAY_COLUMNS)] for hour in changed_hours}
    with _cache_small_dimensions(warehouse.star()) as star:
        run_concurrently(
            warehouse.spark,
            lambda: append_facts(warehouse, _filter_by_periods(star, changed_hours)),
            lambda: replace_facts(warehouse, star),
            lambda: dashboard.publish(
                warehouse, _filter_by_periods(star, changed_days), changed_days
            ),
        )
    bookmark.save()


def refresh(warehouse: Warehouse, landing: DataFrame) -> None:
    """Load the dimensions from landing rows, then the facts and the dashboard. Safe to rerun at any point."""
    load_dimensions(warehouse, landing)
    load_facts_incrementally(warehouse)


def merge_small_files(warehouse: Warehouse, landing: DataFrame) -> None:
    """Compact small files in the append-only facts and in the hourly dimension partitions affected by ``landing``."""
    hours = get_affected_hours(warehouse, landing)
    map_concurrently(
        warehouse.spark,
        lambda spec: warehouse[spec].merge_small_files(hours),
        layout.DIMENSION_TABLES,
    )
    engagement_table = warehouse[layout.FACT_TWEET_ENGAGEMENT]
    engagement_table.merge_small_files(
        engagement_table.partitions_of(TWEET.rows(landing))
    )
    warehouse[layout.FACT_USER_ACTIVITY].merge_small_files()


def rebuild_dimensions(lake: Lake, landing: DataFrame) -> Warehouse:
    """Drop the four dimension tables, if they exist, and recreate them from ``landing`` only."""
    warehouse = Warehouse(lake)

    def rebuild_dimension(dimension: Dimension) -> None:
        lake.table(dimension.table).drop()
        # Dropping an external table leaves its files, so the new rows must replace them instead of being appended.
        warehouse[dimension.table].replace(dimension.rows(landing).distinct())

    map_concurrently(lake.spark, rebuild_dimension, DIMENSIONS)
    return warehouse
