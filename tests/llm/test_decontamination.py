"""Tests for the window search against a reference edit distance. Items and edits are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.errors import InputError
from blotter.llm import queries
from blotter.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from blotter.llm.tables import read_corpus_table
from blotter.llm.window_index import WindowIndex, substring_edit_distance
from blotter.sources.tables import create_literal_df
from tests.llm.support import corpus, make_sentence, make_documents, words
from tests.support import get_physical_plan, collect_sorted


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(text):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return min(row)


def apply_random_edits(item, num_edits, rng):
    item = item.copy()
    for pos in sorted(rng.sample(range(len(item)), num_edits), reverse=True):
        num_removed, num_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        item[pos : pos + num_removed] = words(rng.getrandbits(32), num_added)
    return item


def benchmark(spark, rows):
    return create_literal_df(spark, list(rows), "item_id BIGINT, text STRING")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


def test_high_recall_at_edit_limit_and_no_matches_beyond_it():
    rng = random.Random(0)
    items = [words(size, size) for size in (5, 9, 10, 15, 24, 40, 64, 65, 150)]
    index = WindowIndex([" ".join(item) for item in items], 0.2, 0.99, 5)
    samples = [
        (
            item_id,
            words(1_000 + i, i % 7)
            + apply_random_edits(item, len(item) // 5 + (i > 80), rng),
        )
        for item_id, item in enumerate(items)
        for i in range(100)
    ]
    actual = index.search([" ".join(text) for _, text in samples])
    distances = [
        (item_id, reference_edit_distance(items[item_id], text))
        for item_id, text in samples
    ]
    expected = [
        {n: edits} if edits <= len(items[n]) // 5 else {} for n, edits in distances
    ]
    assert all(
        matches in (reference, {}) for matches, reference in zip(actual, expected)
    )
    assert sum(map(len, actual)) >= 0.98 * sum(map(len, expected)) > 700


def test_matches_do_not_span_documents():
    item = words(1, 30)
    halves = [" ".join(item[:15]), " ".join(item[15:])]
    assert WindowIndex([" ".join(item)], 0.2, 0.99, 5).search(halves) == [{}, {}]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_chars=200)])
def test_handles_edge_case_rows(spark, matching):
    first = make_sentence(1, 20)
    second = make_sentence(2, 30)
    too_short = [(3, None), (4, "Yes."), (5, "?")]
    items = benchmark(spark, [(1, first), (1, first), (2, second), *too_short])
    documents = make_documents(
        spark,
        [
            (None, first),
            (1, None),
            (2, ""),
            (3, "Yes."),
            (3, "Yes."),
            (4, second.upper().replace(" ", ",\n") + " ".join(words(1, 20)[1:])),
            (5, make_sentence(3, 300_000) + second),
        ],
    )
    actual = find_contamination(documents, items, matching).orderBy("doc_id").collect()
    assert [tuple(row) for row in actual] == [
        (None, True, [(1, 0)]),
        (1, False, []),
        (2, False, []),
        (3, False, []),
        (3, False, []),
        (4, True, [(1, 1), (2, 0)]),
        (5, True, [(2, 0)]),
    ]
    clean_df = drop_contaminated(documents, items, matching)
    assert clean_df.columns == documents.columns
    assert collect_sorted(clean_df, "doc_id") == [(1,), (2,), (3,), (3,)]


def test_handles_empty_tables(spark):
    assert find_contamination(
        corpus(spark, []), benchmark(spark, [(1, make_sentence(1))])
    ).isEmpty()
    assert (
        drop_contaminated(
            corpus(spark, [make_sentence(1)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_recall_of_one():
    with pytest.raises(InputError):
        MatchConfig(recall=1)


def test_finds_contamination_in_sample_corpus_without_shuffle(spark, data_dir):
    items = collect_sorted(read_corpus_table(spark, data_dir, "benchmark"))
    documents = read_corpus_table(spark, data_dir, "documents")
    expected = [
        (doc_id, item_id)
        for doc_id, text in collect_sorted(documents, "doc_id", "text")
        for item_id, item in items
        if item.casefold() in text.casefold()
    ]
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert (
        expected
        and collect_sorted(result_df.selectExpr("doc_id", "explode(matches.item_id)"))
        == expected
    )
    assert "Exchange" not in get_physical_plan(result_df)
