"""JSON parsing with stricter validation than ``from_json``.

``from_json`` ignores trailing text after the first value and coerces any value in a string field to its JSON text.
This module requires a document to be exactly one object, and a string field to hold a string or an integer.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from feedmill.operators.execution import with_column_once
from feedmill.schemas import STRING, record

# A Test builds a SQL predicate from a SQL expression. A ValidationRule overrides it for one field and may reuse it.
Test = Callable[[str], str]
ValidationRule = Callable[[str, Test], str]

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = "__end_of_document"


def is_text_variant(value: str) -> str:
    """Return SQL that checks whether a variant is a string, a null or an integer, including integers over 64 bits."""
    return rf"schema_of_variant({value}) RLIKE r'^(STRING|VOID|BIGINT|DECIMAL\((19|[23]\d),0\))$'"


def _is_unambiguous_string(value: str) -> str:
    """Return SQL that checks that a string cannot have been coerced from a JSON array, object, boolean or float."""
    return rf"{value} NOT RLIKE r'^(?:[\[{{]|true$|false$|-?\d+[.eE])'"


def _build_string_predicate(
    value: str, data_type: DataType, check: Test, rules: Mapping[str, ValidationRule]
) -> str:
    """Build SQL that applies ``check`` to every non-null string-typed value; empty if the type contains no strings."""
    if isinstance(data_type, StringType):
        return f"({value} IS NULL OR {check(value)})"
    if isinstance(data_type, MapType):
        return _build_string_predicate(
            f"map_values({value})", ArrayType(data_type.valueType), check, rules
        )
    if isinstance(data_type, ArrayType):
        condition = _build_string_predicate("item", data_type.elementType, check, rules)
        return (
            condition and f"({value} IS NULL OR forall({value}, item -> {condition}))"
        )
    if isinstance(data_type, StructType):
        conditions = (
            (
                rules[field.name](f"{value}.`{field.name}`", check)
                if field.name in rules
                else _build_string_predicate(
                    f"{value}.`{field.name}`", field.dataType, check, rules
                )
            )
            for field in data_type
        )
        return " AND ".join(filter(None, conditions))
    return ""


def _replace_strings_with_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StringType):
        return VariantType()
    if isinstance(data_type, MapType):
        return MapType(
            data_type.keyType, _replace_strings_with_variants(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variants(data_type.elementType))
    if isinstance(data_type, StructType):
        return record(
            **{
                field.name: _replace_strings_with_variants(field.dataType)
                for field in data_type
            }
        )
    return data_type


def with_parsed_object(
    df: DataFrame,
    output_col: str,
    text: Column,
    schema: StructType,
    rules: Mapping[str, ValidationRule] | None = None,
) -> DataFrame:
    """Parse ``text`` into the struct column ``output_col``, which is null unless the text is one well-typed JSON object.

    The text is wrapped in an array, followed by a sentinel derived from its hash. The sentinel parses as the second
    element only if the text was exactly one value. A document is reparsed with its JSON types preserved only in the
    rare case that one of its strings could have been coerced from another type.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(f',{{"{END_SENTINEL}":'),
        sentinel,
        F.lit("}]}"),
    )
    wrapper_schema = record(
        items=ArrayType(record(schema, **{END_SENTINEL: STRING})), unparsed=STRING
    )
    wrapper = F.from_json(
        wrapped_json,
        wrapper_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unparsed"},
    )
    is_single_value = F.expr("_frame.unparsed IS NULL") & (
        F.expr(f"get(_frame.items, 1).{END_SENTINEL}") == sentinel
    )

    is_unambiguous = F.expr(
        _build_string_predicate(output_col, schema, _is_unambiguous_string, rules or {})
        or "true"
    )
    is_well_typed = F.expr(
        _build_string_predicate("_typed", schema, is_text_variant, rules or {})
        or "true"
    )
    # Variants store integers of over 38 digits as floats. Shortening digit runs avoids this and preserves JSON types.
    typed = F.from_json(
        F.regexp_replace(text, r"\d{39,}", "11111"),
        _replace_strings_with_variants(schema),
        STRICT_JSON_OPTIONS,
    )
    parsed = (
        df.withColumn("_frame", wrapper)
        .withColumn(output_col, F.when(is_single_value, F.expr("get(_frame.items, 0)")))
        .withColumn("_typed", F.when(~is_unambiguous, typed))
    )
    return with_column_once(
        parsed, output_col, F.when(is_well_typed, F.col(output_col))
    ).drop("_frame", "_typed")
