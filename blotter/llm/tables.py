"""Helpers for reading corpus tables from a data directory and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import InputError
from blotter.sources.tables import table_path

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

JUNK_GRADE, TOXIC_GRADE, CLEAN_GRADE = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` with all their columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``quality`` and ``toxic`` labels as a ``grade``: junk, well-formed but toxic, or clean.

    The grade is null if a label needed to determine it is null.
    """
    grade_sql = f"""
        CASE WHEN quality = 0 THEN {JUNK_GRADE}
             WHEN quality = 1 AND toxic = 1 THEN {TOXIC_GRADE}
             WHEN quality = 1 AND toxic = 0 THEN {CLEAN_GRADE} END"""
    return read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{grade_sql} AS grade"
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)
