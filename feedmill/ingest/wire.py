"""Parse the two wire formats, search pages and enriched lines, including the special cases they allow."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from feedmill import schemas
from feedmill.operators.strict_json import Test, is_text_variant, with_parsed_object

# Sentinel pinned_tweet_id that may be sent for an account with no pinned post.
NO_PINNED_POST = "[]"


def _with_mentions_as_text(schema: StructType) -> StructType:
    """Type mentions as strings to accept both forms: an object, or a string encoding one in single or double quotes."""
    field_types = {field.name: field.dataType for field in schema}
    return schemas.record(
        **{**field_types, "entities": schemas.record(mentions=schemas.STRING_ARRAY)}
    )


def _mentions_rule(mentions: str, _test: Test) -> str:
    values = "map_values(from_json(string(mention), 'map<string,variant>'))"
    is_text_map = rf"string(mention) RLIKE r'\}}\s*$' AND forall({values}, entry -> {is_text_variant('entry')})"
    return f"({mentions} IS NULL OR forall({mentions}, mention -> string(mention) IS NULL OR ({is_text_map}) IS TRUE))"


def _pinned_rule(pinned: str, test: Test) -> str:
    return (
        f"({pinned} IS NULL OR string({pinned}) = '{NO_PINNED_POST}' OR {test(pinned)})"
    )


_RULES = {"mentions": _mentions_rule, "pinned_tweet_id": _pinned_rule}
_LINE = _with_mentions_as_text(schemas.LINE)
_PAGE = schemas.record(
    schemas.record(data=ArrayType(_with_mentions_as_text(schemas.POST))),
    schemas.PAGE[1:],
)


def with_line(df: DataFrame, json_col: Column) -> DataFrame:
    """Parse JSON into the struct column ``line``, which is null if the JSON does not match the line schema."""
    return with_parsed_object(df, "line", json_col, _LINE, _RULES)


def with_page(df: DataFrame, json_col: Column) -> DataFrame:
    """Parse JSON into the struct column ``page``, which is null if the JSON does not match the page schema."""
    return with_parsed_object(df, "page", json_col, _PAGE, _RULES)


def post_columns(post_col: str) -> list[Column]:
    """Return the fields of the post struct in ``post_col``, with each mention parsed into a map."""
    mentions = F.expr(
        f"transform({post_col}.entities.mentions, mention -> from_json(mention, 'map<string,string>'))"
    )
    entities = (
        F.col(f"{post_col}.entities").withField("mentions", mentions).alias("entities")
    )
    return [
        entities if name == "entities" else F.col(f"{post_col}.{name}")
        for name in schemas.POST.names
    ]


def user_column(user_col: str) -> Column:
    """Return the user struct in ``user_col``, with the ``NO_PINNED_POST`` sentinel replaced by null."""
    pinned_id = F.nullif(F.col(f"{user_col}.pinned_tweet_id"), F.lit(NO_PINNED_POST))
    return F.col(user_col).withField("pinned_tweet_id", pinned_id).alias("user")
