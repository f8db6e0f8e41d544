"""Migrate a legacy warehouse that contains placeholder strings for missing values and duplicate rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import or_empty
from feedmill.functions.posts import MISSING_TEXT, MISSING_TIER, popularity_tier
from feedmill.operators.execution import map_concurrently
from feedmill.operators.reshape import union_by_name
from feedmill.schemas import STRING, record
from feedmill.sources.tables import TableSpec
from feedmill.warehouse import layout
from feedmill.warehouse.layout import Warehouse
from feedmill.warehouse.refresh import rebuild_reports

# Rows with a null or placeholder ID, serialized as JSON.
REJECTED_ROWS = TableSpec(
    "landing",
    "rejected_legacy_rows",
    record(table_name=STRING, content=STRING),
    sparse=True,
)


def _has_id(spec: TableSpec) -> Column:
    return F.nullif(spec.schema.names[0], F.lit(MISSING_TEXT)).isNotNull()


def _build_repair_expressions(spec: TableSpec) -> dict[str, Column]:
    """Return a repair expression for each column that may contain a placeholder."""
    if spec in (layout.DIM_PLACE, layout.DIM_MEDIA):
        string_columns = (
            field.name for field in spec.schema if field.dataType == STRING
        )
        return {name: F.nullif(name, F.lit(MISSING_TEXT)) for name in string_columns}
    if spec is layout.DIM_USER:
        stored_tier = F.nullif("user_popularity", F.lit(MISSING_TIER))
        return {
            "user_popularity": F.coalesce(
                stored_tier, popularity_tier("followers_count")
            )
        }
    if spec is layout.DIM_TWEET:
        return {name: or_empty(name) for name in ("hashtags_list", "media_ids")}
    return {}


def migrate_legacy_tables(
    warehouse: Warehouse, exports: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Overwrite each table with its cleaned export and rebuild the reports.

    Rows without a valid ID go to ``REJECTED_ROWS``. The remaining rows are repaired and then deduplicated.
    Returns the number of rows affected by each step, per ``table_name``.
    """

    def migrate_table(spec: TableSpec) -> None:
        warehouse[spec].replace(
            exports[spec]
            .filter(_has_id(spec))
            .withColumns(_build_repair_expressions(spec))
            .distinct()
        )

    def get_rejected_rows(spec: TableSpec) -> DataFrame:
        columns = (f"'{spec.name}' AS table_name", "to_json(struct(*)) AS content")
        return exports[spec].filter(~_has_id(spec)).selectExpr(*columns)

    def build_migration_report(spec: TableSpec) -> DataFrame:
        change_flags = F.array(
            F.lit(False),
            *(
                ~F.col(name).eqNullSafe(value)
                for name, value in _build_repair_expressions(spec).items()
            ),
        )
        outcome = (
            F.when(~_has_id(spec), "rejected")
            .when(F.array_max(change_flags), "repaired")
            .otherwise("sound")
        )
        outcomes_df = (
            exports[spec]
            .select(outcome.alias("outcome"))
            .union(warehouse[spec].read().select(F.lit("written")))
        )
        return outcomes_df.selectExpr(
            f"'{spec.name}' AS table_name",
            "count_if(outcome != 'written') AS rows_before",
            "count_if(outcome = 'rejected') AS rows_rejected",
            "count_if(outcome = 'repaired') AS rows_repaired",
            "count_if(outcome IN ('sound', 'repaired')) - count_if(outcome = 'written') AS rows_repeated",
            "count_if(outcome = 'written') AS rows_after",
        )

    map_concurrently(warehouse.spark, migrate_table, exports)
    warehouse[REJECTED_ROWS].replace(union_by_name(map(get_rejected_rows, exports)))
    rebuild_reports(warehouse, warehouse.star())
    return union_by_name(map(build_migration_report, exports))
