"""Profile the fields of JSON documents with an unknown schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.execution import session_settings, with_column_once
from feedmill.operators.reshape import union_by_name
from feedmill.sources.scratch import Scratch, materialize

LEVELS_PER_PASS = 8

# If an object has duplicate keys, the last value is used.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Replaces each object in ``nodes`` with its fields.
_EXPAND_LEVEL_SQL = """
    flatten(transform(nodes, node -> coalesce(
        transform(
            map_entries(try_cast(node.value AS map<string, variant>)),
            field -> struct(concat_ws('.', node.path, field.key) AS path, field.value AS value)
        ),
        array(node)
    )))"""

_DESCRIBE_NODES_SQL = """
    transform(nodes, node -> struct(
        node.path AS path,
        decode(
            left(coalesce(schema_of_variant(node.value), 'VOID'), 4),
            'OBJE', 'object', 'ARRA', 'array', 'STRI', 'string', 'BOOL', 'boolean', 'VOID', 'null', 'number'
        ) AS json_type,
        if(try_cast(node.value AS map<string, variant>) IS NULL, NULL, to_json(node.value)) AS content
    ))"""

_REPARSE_OBJECTS_SQL = """
    transform(
        filter(shape, node -> node.json_type = 'object'),
        node -> struct(node.path AS path, parse_json(node.content) AS value)
    )"""


def _aggregate_stats(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("documents").alias("documents"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _parse_root_objects(df: DataFrame, json_col: str, time_col: str) -> DataFrame:
    """Parse texts that are exactly one JSON object. Wrapping each in an array with a sentinel detects trailing data."""
    wrapped = F.expr(
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )
    return (
        with_column_once(
            df.filter(F.col(json_col).rlike(r"^\s*\{")), "_framed", wrapped
        )
        .filter(f"try_variant_get(_framed, '$[1]', 'bigint') = xxhash64({json_col})")
        .selectExpr(
            "array(struct(string(NULL) AS path, variant_get(_framed, '$[0]') AS value)) AS nodes",
            "array() AS leaves",
            "1L AS documents",
            f"{time_col} AS first_seen",
            f"{time_col} AS last_seen",
        )
    )


def count_json_leaves(df: DataFrame, json_col: str, time_col: str) -> DataFrame:
    """Count ``documents`` per dotted ``path`` and ``json_type``, with the times each was first and last seen.

    Only texts that Spark parses as exactly one JSON object are counted. Objects are flattened; arrays are leaves. Each
    pass expands several levels and aggregates documents with the same shape, until no nested objects remain.
    """
    has_objects = F.exists("shape", lambda node: node["json_type"] == "object")
    leaves = F.filter("shape", lambda node: node["json_type"] != "object")
    with Scratch(df.sparkSession, "leaves") as scratch, session_settings(
        df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF
    ):
        pending, remaining, finished = (
            _parse_root_objects(df, json_col, time_col),
            True,
            [],
        )
        while remaining:
            for _ in range(LEVELS_PER_PASS):
                pending = pending.withColumn("nodes", F.expr(_EXPAND_LEVEL_SQL))
            shape = F.sort_array(F.array_union("leaves", F.expr(_DESCRIBE_NODES_SQL)))
            shapes, remaining = scratch.store_counted(
                _aggregate_stats(pending.withColumn("shape", shape), "shape"),
                has_objects,
            )
            finished.append(shapes.filter(~has_objects))
            pending = shapes.filter(has_objects).withColumns(
                {"leaves": leaves, "nodes": F.expr(_REPARSE_OBJECTS_SQL)}
            )
        return materialize(
            _aggregate_stats(
                union_by_name(finished).select("*", F.inline("shape")),
                "path",
                "json_type",
            )
        )
