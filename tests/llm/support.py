"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "record",
    "digest",
    "node",
    "blob",
    "findings",
    "matches",
    "identity",
    "kept",
    "score",
    "grade",
    "n_tokens",
    "n_words",
    "class_id",
    "size",
    "count",
    "key",
    "found",
    "a.b",
)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with sequential ids starting at 0."""
    return make_documents(spark, enumerate(texts))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, list(rows), "doc_id BIGINT, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def words(seed: int, num_words: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
        for _ in range(num_words)
    ]


def make_sentence(seed: int, num_words: int = 60) -> str:
    return " ".join(words(seed, num_words)).capitalize() + "."
