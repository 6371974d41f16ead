"""Test the token length histogram against a reference tokenizer and pure-Python aggregates."""

import math
from fractions import Fraction

import pytest
from tokenizers import Tokenizer

from blotter.errors import InputError
from blotter.llm import queries
from blotter.llm.tables import BPE_RANKS_FILE, read_corpus_table, resolve_tokenizer_path
from blotter.llm.token_counts import LengthHistogram, encoded_lengths
from blotter.sources.tables import create_literal_df
from tests.llm.support import corpus, make_documents
from tests.support import collect_sorted

LENGTHS = [0, 0, 3, 3, 3, 7, 1_023, 1_024, 1_025, 5_000]


@pytest.fixture(scope="module")
def count_tokens():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def make_histogram(spark, lengths):
    return LengthHistogram.of(
        create_literal_df(spark, [[n] for n in lengths], "n_tokens BIGINT")
    )


def test_token_counts_for_edge_case_texts(spark, count_tokens):
    texts = [
        None,
        "",
        "It's  a\n\n test ",
        "<|endoftext|>",
        "梦𝄞",
        " " * 1_100_000 + "x it's  so",
    ]
    rows = [(None, "no id"), (0, None), *enumerate(texts)]
    lengths_df = encoded_lengths(
        make_documents(spark, rows), resolve_tokenizer_path(BPE_RANKS_FILE)
    )
    assert collect_sorted(lengths_df) == [
        (doc_id, count_tokens(text)) for doc_id, text in rows
    ]


def test_truncated_totals_for_every_limit(spark):
    limits = range(5_003)
    assert collect_sorted(make_histogram(spark, LENGTHS).truncated_totals(limits)) == [
        (limit, sum(min(n, limit) for n in LENGTHS), sum(n > limit for n in LENGTHS))
        for limit in limits
    ]


def test_quantiles_at_and_between_cdf_steps(spark):
    probabilities = [Fraction(i, 20) for i in range(21)]
    quantiles_df = make_histogram(spark, LENGTHS).quantiles(
        [float(p) for p in probabilities]
    )
    assert collect_sorted(quantiles_df) == [
        (float(p), LENGTHS[max(math.ceil(p * 10), 1) - 1]) for p in probabilities
    ]


def test_rejects_out_of_range_quantiles_and_limits(spark):
    with pytest.raises(InputError):
        make_histogram(spark, [1]).quantiles([1.5])
    with pytest.raises(InputError):
        make_histogram(spark, [1]).truncated_totals([-1])


def test_empty_corpus(spark):
    histogram = LengthHistogram.of(
        encoded_lengths(corpus(spark, []), resolve_tokenizer_path(BPE_RANKS_FILE))
    )
    assert collect_sorted(histogram.totals()) == [(0, 0)]
    assert histogram.table.isEmpty() and histogram.quantiles([0.5]).isEmpty()


def test_sample_corpus_histogram_matches_reference(spark, small_dir, count_tokens):
    documents = read_corpus_table(spark, small_dir, "documents")
    lengths = [count_tokens(row.text) for row in documents.collect()]
    histogram_df = queries.token_length_histogram(spark, small_dir)
    assert collect_sorted(
        histogram_df, "n_tokens", "n_docs", "total_tokens", "truncated_tokens"
    ) == [
        (n, lengths.count(n), sum(lengths), sum(min(n, length) for length in lengths))
        for n in sorted(set(lengths))
    ]
