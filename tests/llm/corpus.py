"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row size draw copy copies target stratum fingerprint first leader lines removed n_lines "
    "removed_lines domain salt kept n_words words window score clauses toxic block bucket ids "
    "start sequence_id weight number a.b"
).split()

Document = tuple[int | None, str | None, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(
    seed: int, n_words: int = 80, vocab_size: int = 400, line_words: int = 12
) -> str:
    rng = Random(seed)
    tokens = [f"w{int(vocab_size * rng.random() ** 3)}" for _ in range(n_words)]
    return "\n".join(
        " ".join(tokens[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def make_documents_df(
    spark: SparkSession, documents: list[Document], n_partitions: int = 3
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in documents], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def make_documents(*texts: str | None) -> list[Document]:
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def with_clashing_columns(documents_df: DataFrame) -> DataFrame:
    return documents_df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


# Covers nulls in every column; empty, blank and very long texts; and duplicate ids and rows.
EDGE_CASE_DOCUMENTS: list[Document] = [
    *((n, generate_text(n), "abc"[n % 3]) for n in range(12)),
    (12, None, "a"),
    (13, "", None),
    (14, " \t\r\n\x0b\x0c\n", "b"),
    (15, generate_text(15, 70_000, 50_000), "a"),
    (16, "x" * 20_000, "b"),
    (17, generate_text(3), None),
    (18, "Größe ÉTÉ 😀 a b\x00c <|endoftext|> #*$%&|<>\r\n" * 30, "É"),
    (19, "one", "c"),
    (20, generate_text(20), "a"),
    (20, generate_text(20), "a"),
    (21, generate_text(21), "b"),
    (21, generate_text(22), "b"),
    (None, generate_text(23), "c"),
    (None, generate_text(5), "c"),
    (None, None, None),
    (-(2**63), "first of all", "a"),
    (2**63 - 1, "last of all", "a"),
]
