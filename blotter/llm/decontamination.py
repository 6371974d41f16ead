"""Benchmark decontamination: find documents with exact or fuzzy matches of benchmark items.

The items are indexed (see ``window_index``) and the index is shipped to the executors, so the
search does not shuffle documents. A benchmark too large for one index is searched block by block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.errors import InputError
from blotter.llm.arrays import make_text_udf
from blotter.llm.window_index import WindowIndex
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import materialize

_MATCHES_TYPE = "ARRAY<STRUCT<item_id: BIGINT, edits: INT>>"
# Each chunk iterates over every window size, so fewer, larger chunks reduce overhead.
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Matching ignores case and punctuation. ``edit_share`` is the fraction of an item's words that
    may be inserted, deleted or substituted, and ``recall`` is the probability of detecting an item
    with that many edits. Null items and items shorter than ``min_words`` are ignored to avoid false
    positives. ``block_chars`` caps the characters per index, and therefore its size.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    block_chars: int = 4 << 20

    def __post_init__(self):
        if not (0 <= self.edit_share < 1 and 0 < self.recall < 1):
            raise InputError("The share of edits and the recall must lie below 1.")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for every document, including duplicates.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``matches`` is a sorted, deduplicated
    array of each matched item's ``item_id`` and word-level ``edits``. Null and empty texts are
    never flagged, and an empty benchmark flags nothing.
    """
    annotated = _with_matches(documents.select("doc_id", "text"), benchmark, config)
    return annotated.selectExpr(
        "record.doc_id", "size(matches) > 0 AS contaminated", "matches"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    return (
        _with_matches(documents, benchmark, config)
        .filter("size(matches) = 0")
        .select("record.*")
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Wrap each row in a ``record`` struct and add its benchmark ``matches``."""
    df = documents.select(F.struct("*").alias("record"))
    text = F.col("record.text")
    digest = F.sha2(text, 256).alias("digest")
    matches = F.array().cast(_MATCHES_TYPE)
    hit_dfs = []
    for block_idx, block in enumerate(
        _iter_benchmark_blocks(benchmark, config.block_chars)
    ):
        if block_idx:
            # Materialize the previous block's few matches so that its index can be released.
            hit_dfs.append(
                materialize(df.select(digest, F.explode(matches).alias("match")))
            )
        matches = _find_matches(text, block, config)
    if hit_dfs:
        hits = reduce(DataFrame.union, hit_dfs).groupBy("digest")
        hits = hits.agg(F.expr("collect_set(match) AS hits"))
        df = join_lookup(df.select("*", digest), hits, ["digest"], "left")
        matches = F.concat(matches, F.coalesce("hits", F.array()))
    return df.select("record", F.sort_array(F.array_distinct(matches)).alias("matches"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    block, num_chars = [], 0
    for item_id, text in (
        benchmark.select("item_id", "text").filter("text <> ''").toLocalIterator()
    ):
        if block and num_chars + len(text) > block_chars:
            yield block
            block, num_chars = [], 0
        block.append((item_id, text))
        num_chars += len(text)
    if block:
        yield block


def _find_matches(
    text: Column, block: list[tuple[int, str]], config: MatchConfig
) -> Column:
    ids, item_texts = zip(*block)
    index = WindowIndex(item_texts, config.edit_share, config.recall, config.min_words)
    dtype = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))

    def search(texts: pa.StringArray) -> pa.ListArray:
        results = index.search(texts.to_pylist())
        return pa.array(
            [[(ids[i], edits) for i, edits in hits.items()] for hits in results], dtype
        )

    return make_text_udf(search, _MATCHES_TYPE, _CHUNK_BYTES)(text)
