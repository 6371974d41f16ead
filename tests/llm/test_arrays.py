"""Tests for the helpers shared by several operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm.arrays import Characters, SortedHashIndex, iter_chunks
from blotter.llm.expressions import prefix_scan
from blotter.llm.fitting import minimise

HASHES = st.integers(0, 2**64 - 1)


@given(st.sets(HASHES), st.lists(HASHES))
def test_sorted_hash_index_finds_exactly_the_indexed_keys(keys, extra_probes):
    keys, probes = sorted(keys), [*extra_probes, *keys]
    probe_indices, key_indices = SortedHashIndex(np.array(keys, np.uint64)).find(
        np.array(probes, np.uint64)
    )
    expected = [
        (i, keys.index(probe)) for i, probe in enumerate(probes) if probe in keys
    ]
    assert list(zip(probe_indices, key_indices)) == expected


@given(st.lists(st.text("ab é\n𝄞\0", max_size=12), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = Characters.of(texts).words(lambda char: not char.isspace())
    words = [word for text in texts for word in text.split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_chunks_cover_all_rows_and_split_after_long_text():
    texts = pa.array(["a", None, "b" * 5_000, "c", ""])
    assert list(iter_chunks(texts, limit=1_000)) == [slice(0, 3), slice(3, 5)]
    assert list(iter_chunks(texts[:0])) == []


def test_prefix_scan_matches_cumsum_across_array_lengths(spark):
    arrays_df = spark.range(40).selectExpr(
        "array_remove(sequence(0, int(id)), 0) AS numbers"
    )
    sums = arrays_df.select(prefix_scan(F.col("numbers"), lambda a, b: a + b)).collect()
    assert [row[0] for row in sums] == [
        np.cumsum(range(1, n + 1)).tolist() for n in range(40)
    ]


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.array([1, 30, 900.0])
    optimum = np.array([3, -2, 1.0])

    def loss_and_gradient(point):
        return scales @ (point - optimum) ** 2, 2 * scales * (point - optimum)

    assert np.allclose(
        minimise(loss_and_gradient, np.zeros(3), tolerance=1e-12), optimum, atol=1e-4
    )
