"""Predefined corpus jobs, each applying one operator to the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import pieces, secrets
from blotter.llm.decontamination import find_contamination
from blotter.llm.language_id import fit_language_model
from blotter.llm.line_rules import clean_lines
from blotter.llm.near_duplicates import cluster_near_duplicates
from blotter.llm.page_differencing import extract_main_text
from blotter.llm.piece_model import load_piece_model
from blotter.llm.quality import fit_ordinal_model
from blotter.llm.sharding import write_shards
from blotter.llm.tables import (
    BPE_RANKS_FILE,
    CLEAN_GRADE,
    PIECE_MODEL_FILE,
    read_corpus_table,
    read_ratings,
    resolve_tokenizer_path,
)
from blotter.llm.token_counts import LengthHistogram, encoded_lengths
from blotter.sources.scratch import create_scratch_folder

NUM_SHARDS = 16
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of document token counts, with totals, quantiles and truncated totals."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return LengthHistogram.of(
        encoded_lengths(documents, resolve_tokenizer_path(BPE_RANKS_FILE))
    ).table


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, its text without failing lines, and whether it is kept."""
    return clean_lines(read_corpus_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shuffled shards and return each document's location, size and checksum.

    The sharding strategy (``law``) is ``rows``: shard row counts differ by at most one. The shards
    cannot grow without moving rows, so ``grown_shard`` is null.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded = write_shards(
        documents, f"{create_scratch_folder(spark, 'corpus')}/shards", NUM_SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to its text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pieces.encode(
        documents, load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.expr("bigint(length(text)) AS n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "neighbour_id", "n_shared_lines"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, listing ``spans`` as comma-separated ``kind:start:end``.

    Findings from the three base rules are also counted per rule and hashed into ``base_sha256``.
    """
    ledger = secrets.ScanLedger(spark, create_scratch_folder(spark, "ledger"))
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_findings(kinds: Sequence[str]) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return ledger.scan(read_corpus_table(spark, data_dir, "documents")).select(
        "record.doc_id",
        *(
            F.size(filter_findings([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely good and non-toxic."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return fit_ordinal_model(documents, read_ratings(spark, data_dir)).grade(
        documents, CLEAN_GRADE
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(f"NOT {IS_HELD_OUT}"))
    return model.identify(documents).selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score", "ambiguous"
    )
