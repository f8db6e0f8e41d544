"""Flattening, conforming and combining DataFrames by column name."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from feedmill.functions.columns import leaf_paths


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs to one column per leaf field, joining names with underscores. Arrays and maps are unchanged."""
    return df.selectExpr(
        *(
            f"`{'`.`'.join(path)}` AS `{'_'.join(path)}`"
            for path in leaf_paths(df.schema)
        )
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing columns with nulls and dropping extras."""
    existing_cols = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        source = f"`{field.name}`" if field.name in existing_cols else "NULL"
        return f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert arrays to comma-separated strings for flat reports. Map elements use their ``id``; nulls are skipped."""

    def build_select_expr(field: StructField) -> str:
        column = f"`{field.name}`"
        if not isinstance(field.dataType, ArrayType):
            return column
        has_map_elements = isinstance(field.dataType.elementType, MapType)
        items = (
            f"transform({column}, entry -> entry['id'])" if has_map_elements else column
        )
        return f"array_join({items}, ',') AS {column}"

    return df.selectExpr(*map(build_select_expr, df.schema))
