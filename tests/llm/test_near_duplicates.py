"""Test signatures against exact similarity and clusters against a brute-force reference."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from blotter.llm import queries
from blotter.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from blotter.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from blotter.llm.tables import read_corpus_table
from tests.llm.support import corpus, make_sentence, make_documents, words
from tests.support import reference_components, is_shuffled, collect_sorted


def weights(text):
    tokens = text.casefold().split()
    counts = Counter(zip(*(tokens[i:] for i in range(5)))) or {tuple(tokens): 1}
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x, y):
    weight_pairs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(p / a, q / b) for (p, q), n in weight_pairs.items())
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def cluster_by_brute_force(texts):
    bags = list(map(weights, texts))
    edges = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if not bags[i].keys().isdisjoint(bags[j])
        and reference_similarity(bags[i], bags[j]) > 0.8 - 1e-9
    ]
    cluster_by_id = {
        doc_id: cluster for cluster in reference_components(edges) for doc_id in cluster
    }
    clusters = [cluster_by_id.get(i, {i}) for i in range(len(texts))]
    return [
        (i, min(cluster), len(cluster), i == min(cluster))
        for i, cluster in enumerate(clusters)
    ]


def make_near_duplicates(seed, count, length, max_edits):
    """Yield randomly edited copies of a synthetic text whose prefix is repeated at the end."""
    rng = random.Random(seed)
    original = words(seed, length)
    original += original[: length // 5]
    for _ in range(count):
        edited = original.copy()
        for _ in range(rng.randint(1, max_edits)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 3)] = rng.sample(
                "wxyz", rng.randint(0, 1)
            )
        yield " ".join(edited)


def test_exact_and_estimated_similarity_match_reference():
    texts = [
        *make_near_duplicates(1, 5, 40, 6),
        "a b c d e " * 30,
        "a b c d e a b c",
        "A  b",
        "a b",
        "",
    ]
    bags = weighted_shingles(texts, 5)
    signatures = compute_signatures(bags, 4_096)
    for i, j in combinations(range(len(texts)), 2):
        expected = reference_similarity(weights(texts[i]), weights(texts[j]))
        assert probability_jaccard(bags[i], bags[j]) == pytest.approx(expected)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.03
        )


def test_signatures_are_independent_of_batching():
    bags = weighted_shingles(
        [make_sentence(1, 3), make_sentence(2, 300), make_sentence(3, 30_000)], 5
    )
    assert compute_signatures(bags, 160).tolist() == [
        compute_signatures([bag], 160)[0].tolist() for bag in bags
    ]


@pytest.mark.parametrize(
    "bands", [SimilarityConfig(), SimilarityConfig(bands=12, band_registers=1)]
)
def test_large_clusters_chains_and_shared_prefixes_match_brute_force(
    spark, no_broadcast, bands
):
    shared_prefix = words(1, 70)
    chain_words = words(2, 400)
    texts = [
        *make_near_duplicates(3, 150, 60, 5),
        *make_near_duplicates(4, 40, 200, 12),
        *[make_sentence(5)] * 150,
    ]
    texts += [" ".join(shared_prefix + words(100 + i, 4 + i % 30)) for i in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    random.Random(0).shuffle(texts)
    clusters_df = cluster_near_duplicates(corpus(spark, texts), bands)
    assert collect_sorted(clusters_df) == cluster_by_brute_force(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(words(seed, n + 4))
        for seed, n in [(1, 100), (1, 80), (2, 100), (2, 79)]
    ]
    assert collect_sorted(
        cluster_near_duplicates(corpus(spark, texts)), "doc_id", "class_id"
    ) == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_edge_case_rows(spark):
    long_text = make_sentence(1, 100_000)
    documents = make_documents(
        spark,
        [
            (None, "alone"),
            (None, "short one"),
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Short one"),
            (4, "Short one"),
            (5, long_text),
            (6, long_text + " More."),
        ],
    )
    assert collect_sorted(cluster_near_duplicates(documents)) == [
        (None, None, 1, True),
        (None, 4, 2, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 1, 3, False),
        (4, 4, 2, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
    ]
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns and not is_shuffled(
        deduplicated_df, "bucketed"
    )
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (1, None),
        (4, "Short one"),
        (5, long_text),
    ]


def test_empty_corpus(spark):
    assert cluster_near_duplicates(corpus(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = [
        row[1]
        for row in collect_sorted(read_corpus_table(spark, small_dir, "documents"))
    ]
    assert collect_sorted(
        queries.near_duplicates(spark, small_dir)
    ) == cluster_by_brute_force(texts)
