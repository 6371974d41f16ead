"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Handling of nulls, empty texts, duplicate rows and extra columns is documented by each operator.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import pieces
from blotter.llm.decontamination import drop_contaminated
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.piece_model import load_piece_model
from blotter.llm.quality import fit_ordinal_model
from blotter.llm.secrets import ScanLedger, redacted
from blotter.llm.tables import (
    CLEAN_GRADE,
    PIECE_MODEL_FILE,
    read_corpus_table,
    read_ratings,
    resolve_tokenizer_path,
)
from blotter.sources.scratch import materialize_steps, create_scratch_folder


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as junk or toxic, or whose text is null or blank."""
    return fit_ordinal_model(docs, read_ratings(spark, sf_dir)).select(
        docs, CLEAN_GRADE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars``. Rows without secrets are unchanged."""
    scanned_df = ScanLedger(spark, create_scratch_folder(spark, "ledger")).scan(docs)
    redacted_df = scanned_df.withColumn(
        "text", redacted(F.col("record.text"), F.col("findings"))
    )
    record = F.col("record").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.expr("IF(size(findings) > 0, length(text), record.n_chars)")
        record = record.withField("n_chars", n_chars)
    return redacted_df.select(record.alias("record")).select("record.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, verified by a round-trip decode."""
    return pieces.encode(
        docs, load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output.

    Each intermediate result is released as soon as the next one is materialized.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(read_corpus_table(spark, sf_dir, "documents"), steps)
