"""Top-k selection, overall and per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike, descending


def top_k(df: DataFrame, k: int, value_col: str, label_col: str) -> DataFrame:
    """Return the ``k`` highest integer values with their ``rank`` and label. Nulls sort last; labels break ties."""
    top_rows = df.orderBy(F.desc_nulls_last(value_col), label_col).limit(k)
    sorted_entries = F.sort_array(
        F.collect_list(
            F.struct(F.isnull(value_col), descending(value_col), label_col, value_col)
        )
    )
    ranked = top_rows.select(F.posexplode(sorted_entries).alias("position", "winner"))
    return ranked.select(
        (F.col("position") + 1).alias("rank"),
        f"winner.{label_col}",
        f"winner.{value_col}",
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, *order_cols: ColumnLike
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``rank``.

    Spark plans this pattern with a group limit before the shuffle, so a large group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
