"""Small synthetic test corpora and plain Python reference implementations of the shared definitions."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support.rows import make_df_from_tuples

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo é ñ".split()

# Column names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "rate",
        "copy",
        "copies",
        "count",
        "kept",
        "score",
        "label",
        "line",
        "version",
        "fingerprint",
        "Shard",
    ),
    *(
        "slot",
        "ids",
        "start",
        "secrets",
        "removed_lines",
        "n_words",
        "other5",
        "a.b",
        "odd ` name",
    ),
    *(
        "_draw",
        "_key",
        "_HEAVY",
        "_version",
        "_cuts",
        "_counts",
        "_rank",
        "_block",
        "_hash",
    ),
)


def prose(dice: random.Random, words: int) -> str:
    random_words = (
        "".join(dice.choices(SYLLABLES, k=dice.randint(1, 4))) for _ in range(words)
    )
    return " ".join(word + "." * (dice.random() < 0.1) for word in random_words)


_rng = random.Random(1)
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "One", "b"),
    (5, "TWO\u00a0Words ÉtÉ", "b"),
    (6, prose(_rng, 40_000), "a"),
    (7, "\U0001f600 e\u0301 世界\u2003 x\0y\r\nit's <|endoftext|>  ,. " * 8, None),
    *[(8, prose(_rng, 60), "c")] * 3,
    (9, prose(_rng, 30), "c"),
    (9, prose(_rng, 300), "a"),
    (None, prose(_rng, 50), "b"),
    (None, None, None),
    (-(2**63), "x" * 5_000, "b"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    df = make_df_from_tuples(spark, "doc_id long, text string, source string", rows)
    return df.selectExpr(
        "doc_id", "text", "'en' AS lang", "source", "bigint(length(text)) AS n_chars"
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "site") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("untouched").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_other_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    row = result_df.first().asDict()
    assert len(row) == len(result_df.columns)
    assert [name for name in CONFLICTING_COLUMNS if row.get(name) != "untouched"] == [
        n for n in CONFLICTING_COLUMNS if n in replaced_columns
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def encode_with_reference_tokenizer(
    name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token IDs of each full text, followed by the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_table(data_dir: Path, name: str, table: pa.Table) -> str:
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def query_table_with_duckdb(data_dir: str, table: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.execute(query).fetchall())
