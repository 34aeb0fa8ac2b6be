"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é ß \U0001f9f6 a\x00b",
    "line\r\nbreak\x0b\x0c\x1c.",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address block chance copies count digest end hash hashes hit_words keys kind length origin"
    " original_id part place rank row shard size start term text_hash unit weight window words x"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, plus ``CONFLICTING_COLUMNS``."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def deduplicate_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def assert_matches_sql_statement(df: DataFrame, statement: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(statement)
        assert df.columns == expected.columns
        assert_same_rows(collect_rows(df), expected.fetchall())
