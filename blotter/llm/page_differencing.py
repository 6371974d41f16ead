"""Main text extraction by diffing each web page against the nearest URL on the same host.

Neighbouring pages share a template but differ in article content. Their lines are aligned by
longest common subsequence (LCS), and shared lines are removed. Markup heuristics handle the two
cases where this fails: adverts, menus and comments that vary between pages, and paragraphs that
appear in both articles.

Pages are range-partitioned evenly by host and path, so a large host is spread across many tasks.
Each partition also receives the pages immediately before and after its range, so results do not
depend on partition boundaries. Each page is parsed once, and only its lines are shuffled.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.arrays import map_chunks
from blotter.llm.html_lines import NAMED, UNMARKED, Line, extract_page_lines
from blotter.operators.skew import get_shuffle_partitions

_URL_PATTERN = r"(?s)\A\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)([^#]*)"
_PARSED_SCHEMA = """
    range INT, key STRING, is_sample BOOLEAN, page_id BIGINT, url STRING, lines
    ARRAY<STRUCT<text: STRING, marking: TINYINT, article: INT, tag: STRING, container: INT>>"""
_EXTRACTED_SCHEMA = """
    page_id BIGINT, url STRING, text STRING, neighbour_id BIGINT, n_shared_lines BIGINT"""

# A neighbour containing more than this fraction of a page's text is a duplicate, so it cannot be
# used to detect the template.
_DUPLICATE_THRESHOLD = 0.95


class _Page(NamedTuple):
    key: str
    is_sample: bool
    page_id: int | None
    url: str | None
    lines: list[Line]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text``, ``neighbour_id`` (the page diffed against) and
    ``n_shared_lines`` (the LCS length). Text blocks are trimmed, whitespace-normalised and joined
    with newlines. The neighbour is the previous or next page in URL order, whichever has the longer
    common path prefix. Ties go to the previous page.

    Null HTML produces empty text. Extraction uses markup alone if a page has no host, is the only
    page on its host, or has only duplicates as neighbours. Duplicate rows are preserved.
    """
    host, path = (
        f"coalesce(regexp_extract(url, r'{_URL_PATTERN}', {group}), '')"
        for group in (1, 2)
    )
    sort_key = f"concat_ws(' ', lower({host}), {path}, string(page_id)) AS key"
    keyed_pages = pages.selectExpr(
        sort_key, "bigint(page_id) AS page_id", "url", "html"
    )
    bounds = _range_bounds(keyed_pages)
    parsed_schema, output_schema = (
        to_arrow_schema(StructType.fromDDL(s))
        for s in (_PARSED_SCHEMA, _EXTRACTED_SCHEMA)
    )

    def parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for page in batch.to_pylist():
            page["lines"] = extract_page_lines(page["html"] or "")
            rows += [page | route for route in _route_to_ranges(page["key"], bounds)]
        return pa.RecordBatch.from_pylist(rows, parsed_schema)

    def diff_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _extract_page_text(*page_context)
            for page_context in _with_neighbours(_read_pages(batches))
        )
        for rows in batched(results, 256):
            yield pa.record_batch(list(zip(*rows)), output_schema)

    return (
        map_chunks(keyed_pages, parse_batch, _PARSED_SCHEMA)
        .repartitionById(max(len(bounds), 1), "range")
        .sortWithinPartitions("key", "lines")
        .mapInArrow(diff_partition, _EXTRACTED_SCHEMA)
    )


def longest_common_subsequence(left: Sequence[str], right: Sequence[str]) -> list[int]:
    """Return the indices in ``left`` of an LCS with ``right``, using Hirschberg's algorithm."""
    right_lines = set(right)
    line_ids = {line: i for i, line in enumerate(left) if line in right_lines}
    positions = [i for i, line in enumerate(left) if line in line_ids]
    a = np.array([line_ids[left[i]] for i in positions], int)
    b = np.array([line_ids[line] for line in right if line in line_ids], int)
    matches, stack = [], [(positions, a, b)]
    while stack:
        positions, a, b = stack.pop()
        prefix_len = _common_prefix_length(a, b)
        suffix_len = _common_prefix_length(a[prefix_len:][::-1], b[prefix_len:][::-1])
        matches += positions[:prefix_len] + positions[len(a) - suffix_len :]
        positions, a, b = (
            seq[prefix_len : len(seq) - suffix_len] for seq in (positions, a, b)
        )
        if len(a) == 1 and a[0] in b:
            matches += positions
        elif len(a) > 1 and len(b):
            mid = len(a) // 2
            split = np.argmax(
                _lcs_lengths(a[:mid], b) + _lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
            )
            stack.append((positions[:mid], a[:mid], b[:split]))
            stack.append((positions[mid:], a[mid:], b[split:]))
    return sorted(matches)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    return int(np.append(a[: len(b)] == b[: len(a)], False).argmin())


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``a`` and each prefix of ``b``."""
    row = np.zeros(len(b) + 1, np.int32)
    for line_id in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == line_id)))
    return row


def _range_bounds(keyed_pages: DataFrame) -> list[tuple[str, str]]:
    """Return the minimum and maximum key of each range, with one range per shuffle partition."""
    ranges = keyed_pages.select("key").repartitionByRange(
        get_shuffle_partitions(keyed_pages.sparkSession), "key"
    )
    bounds = ranges.groupBy(F.spark_partition_id()).agg(F.min("key"), F.max("key"))
    return sorted((min_key, max_key) for _, min_key, max_key in bounds.collect())


def _route_to_ranges(key: str, bounds: list[tuple[str, str]]) -> Iterator[dict]:
    """Route a page to its range, replicating boundary pages to adjacent ranges as ``is_sample``."""
    range_id = bisect_left(bounds, key, key=lambda bound: bound[1])
    yield {"range": range_id, "is_sample": False}
    for boundary_key, adjacent_id in zip(
        bounds[range_id], (range_id - 1, range_id + 1)
    ):
        if key == boundary_key and 0 <= adjacent_id < len(bounds):
            yield {"range": adjacent_id, "is_sample": True}


def _read_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Page]:
    for batch in batches:
        for offset in range(0, len(batch), 256):
            for row in batch[offset : offset + 256].to_pylist():
                lines = [Line(**line) for line in row["lines"]]
                yield _Page(
                    row["key"], row["is_sample"], row["page_id"], row["url"], lines
                )


def _with_neighbours(pages: Iterator[_Page]) -> Iterator[tuple[_Page, list[_Page]]]:
    """Yield each page with its distinct same-host neighbours, buffering only three pages."""
    page_counts = ((page, sum(1 for _ in group)) for page, group in groupby(pages))
    prev_page, (page, count) = None, next(page_counts, (None, 0))
    while page:
        next_page, next_count = next(page_counts, (None, 0))
        host = re.match(r"\S* ", page.key)[0]
        neighbours = [
            p
            for p in (prev_page, next_page)
            if p and host != " " and p.key.startswith(host)
        ]
        path = page.key.rpartition(" ")[0]
        neighbours.sort(key=lambda neighbour: -len(commonprefix([path, neighbour.key])))
        for _ in range(0 if page.is_sample else count):
            yield page, neighbours
        prev_page, page, count = page, next_page, next_count


def _extract_page_text(page: _Page, neighbours: list[_Page]) -> tuple:
    texts = [line.text for line in page.lines]
    neighbour_id, shared_indices = None, set()
    for neighbour in neighbours:
        lcs_indices = longest_common_subsequence(
            texts, [line.text for line in neighbour.lines]
        )
        if sum(len(texts[i]) for i in lcs_indices) <= _DUPLICATE_THRESHOLD * sum(
            map(len, texts)
        ):
            neighbour_id = neighbour.page_id
            shared_indices = set(lcs_indices)
            break
    text = "\n".join(_select_main_lines(page.lines, shared_indices))
    return page.page_id, page.url, text, neighbour_id, len(shared_indices)


def _select_main_lines(lines: list[Line], shared_indices: set[int]) -> Iterator[str]:
    """Yield the lines of the main content region, excluding those shared with the neighbour.

    Regions are ranked by markup strength, then by the amount of text unique to the page. A marked
    region retains shared paragraphs whose container also has unique text. If it has no headline,
    the page's unshared ``h1`` lines are included.
    """
    unique_chars = Counter()
    for i, line in enumerate(lines):
        unique_chars[line.marking, line.article] += (
            0 if i in shared_indices else len(line.text)
        )
    region = max(
        unique_chars, key=lambda r: (r[0], unique_chars[r]), default=(UNMARKED, 0)
    )
    # A class name could also match a date or teaser, so require at least half of the unique text.
    is_marked = (
        region[0] > NAMED
        or region[0] == NAMED
        and 2 * unique_chars[region] >= unique_chars.total()
    )
    region_mask = [
        not is_marked or (line.marking, line.article) == region for line in lines
    ]
    lacks_headline = not any(
        line.tag == "h1" and in_region for line, in_region in zip(lines, region_mask)
    )
    content_containers = {
        line.container for i, line in enumerate(lines) if i not in shared_indices
    }
    for i, line in enumerate(lines):
        if i in shared_indices:
            if (
                is_marked
                and region_mask[i]
                and line.is_prose
                and line.container in content_containers
            ):
                yield line.text
        elif region_mask[i] or lacks_headline and line.tag == "h1":
            yield line.text
