"""Corpus token statistics computed from an exact histogram of document lengths.

The corpus is tokenized once. The histogram grows at most with the square root of the token count,
and its suffix sums answer all later queries without rereading the texts.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.errors import InputError
from blotter.operators.sliced_window import (
    SlicedWindow,
    following,
    group_sum,
    running_sum,
)
from blotter.sources.scratch import materialize

# Pre-tokenization pattern for byte-level BPE. Each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on a million spaces, so split long texts in Python.
_LONG_TEXT_THRESHOLD = 500_000


def encoded_lengths(documents: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, using the BPE vocabulary in ``ranks_file``.

    Null and empty texts have zero tokens. Special token strings are encoded as ordinary text.
    """
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def count(text: str) -> int:
            if len(text) < _LONG_TEXT_THRESHOLD:
                return len(encoding.encode_ordinary(text))
            piece_encoding = tiktoken.Encoding(
                "piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
            )
            pieces = regex.finditer(SPLIT_PATTERN, text)
            return sum(
                len(piece_encoding.encode_ordinary(piece[0])) for piece in pieces
            )

        for texts in batches:
            yield pa.array([count(text.as_py() or "") for text in texts], pa.int64())

    return documents.select(
        "doc_id", F.arrow_udf(count_tokens, "BIGINT")("text").alias("n_tokens")
    )


@dataclass(frozen=True)
class LengthHistogram:
    """A document length histogram. ``table`` has one row per distinct ``n_tokens``, with columns:

    - ``n_docs``, ``docs_at_least``, ``tokens_at_least``: the number of documents of this length,
      and the document and token counts of those at least this long.
    - ``total_docs``, ``total_tokens``: the document and token counts of the whole corpus.
    - ``quantile``: the fraction of documents of this length or shorter.
    - ``truncated_tokens``: the token count after truncating every document to this length.
    - ``lowest_limit``: the row covers context limits from this value up to ``n_tokens``. Lowering
      the limit by one reduces ``truncated_tokens`` by ``docs_at_least``.

    Duplicate rows are counted separately. An empty corpus produces an empty table.
    """

    table: DataFrame

    @classmethod
    def of(cls, lengths: DataFrame) -> "LengthHistogram":
        """Build the histogram from the ``n_tokens`` column of ``lengths``."""
        counts = materialize(
            lengths.groupBy("n_tokens").agg(F.expr("count(*) AS n_docs"))
        )
        descending_window = SlicedWindow(
            [], "-n_tokens", slice_by="-(n_tokens div 1024)"
        )
        suffix_sums = descending_window.apply(
            counts,
            docs_at_least=running_sum("n_docs"),
            tokens_at_least=running_sum("n_docs * n_tokens"),
            total_docs=group_sum("n_docs"),
            total_tokens=group_sum("n_docs * n_tokens"),
            next_shorter=following("n_tokens"),
        )
        return cls(
            suffix_sums.selectExpr(
                "* EXCEPT (next_shorter)",
                "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
                "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
                "coalesce(next_shorter + 1, 0) AS lowest_limit",
            )
        )

    def totals(self) -> DataFrame:
        """Return one row with ``total_docs`` and ``total_tokens``, both 0 for an empty corpus."""
        return self.table.selectExpr(
            "coalesce(max(total_docs), 0) AS total_docs",
            "coalesce(max(total_tokens), 0) AS total_tokens",
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the nearest-rank quantile of ``n_tokens`` for each probability (``share``)."""
        if not all(0 <= p <= 1 for p in probabilities):
            raise InputError("Shares lie between 0 and 1.")
        decimal_probs = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
        rank_sql = (
            "greatest(ceil(share * total_docs), 1) - (total_docs - docs_at_least)"
        )
        return (
            self.table.withColumn(
                "share", F.explode(decimal_probs.cast("ARRAY<DECIMAL(13, 12)>"))
            )
            .filter(f"{rank_sql} BETWEEN 1 AND n_docs")
            .selectExpr("double(share) AS share", "n_tokens")
        )

    def truncated_totals(self, limits: Sequence[int]) -> DataFrame:
        """Count the remaining tokens and the truncated documents for each ``context_limit``."""
        if not all(limit >= 0 for limit in limits):
            raise InputError("A context limit cannot be negative.")
        context_limit = F.explode(F.lit(list(limits)).cast("ARRAY<BIGINT>"))
        return (
            self.table.withColumn("context_limit", context_limit)
            .withColumn("shortfall", F.expr("greatest(n_tokens - context_limit, 0)"))
            .filter("context_limit >= lowest_limit")
            .filter("context_limit <= n_tokens OR docs_at_least = n_docs")
            .selectExpr(
                "context_limit",
                "truncated_tokens - shortfall * docs_at_least AS truncated_tokens",
                "docs_at_least - IF(shortfall = 0, n_docs, 0) AS docs_cut",
            )
        )
