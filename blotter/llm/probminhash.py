"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability
distributions" (2018), and Ertl, "ProbMinHash" (2020).
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from blotter.llm.arrays import HASH_BASE, Characters, hash_ngrams, mix

# When few shingles remain active, draw several arrivals per shingle in each pass.
_MIN_ARRIVALS_PER_PASS = 8_192


class ShingleBag(NamedTuple):
    """A text's distinct shingle hashes in ascending order, and their weights (at least 1)."""

    shingles: np.ndarray
    weights: np.ndarray


def weighted_shingles(texts: Sequence[str], shingle_size: int) -> list[ShingleBag]:
    """Return each text's shingles of ``shingle_size`` case-folded words, weighted by 1 + ln(count).

    Log scaling stops a heavily repeated phrase from dominating. A text with fewer than
    ``shingle_size`` words, including an empty one, produces a single shingle.
    """
    characters = Characters.of([text.casefold() for text in texts])
    words, offsets = characters.words(lambda character: not character.isspace())
    ngram_hashes = mix(hash_ngrams(words, shingle_size))
    bags = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= shingle_size:
            text_shingles = ngram_hashes[start : end - shingle_size + 1]
        else:
            text_shingles = mix(hash_ngrams(words[start:end], end - start))
        shingles, counts = np.unique(text_shingles, return_counts=True)
        bags.append(ShingleBag(shingles, 1 + np.log(counts)))
    return bags


def probability_jaccard(a: ShingleBag, b: ShingleBag) -> float:
    """Compute the exact probability Jaccard similarity (plain Jaccard if no shingle repeats)."""
    positions = np.searchsorted(b.shingles, a.shingles)
    is_shared = b.shingles.take(positions, mode="clip") == a.shingles
    x = a.weights[is_shared]
    y = b.weights[positions[is_shared]]
    # After sorting, max(x[j] / x[i], y[j] / y[i]) is the x ratio for j >= i, else the y ratio.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = a.weights.sum() - (np.cumsum(x) - x)
    y_prefix_sum = b.weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def compute_signatures(bags: Sequence[ShingleBag], size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` registers for each bag.

    Two bags match in a given register with probability equal to their similarity.

    Each shingle generates Poisson arrivals with its weight as the rate, and each arrival is
    assigned to a random register. Times and registers are derived from the shingle's hash. A
    register stores the earliest shingle, so a shingle is pruned once its arrival time exceeds that
    of every register in its bag. This takes about n + size * ln(size) arrivals instead of n * size.
    """
    shingles = np.concatenate([bag.shingles for bag in bags])
    mean_wait = 1 / np.concatenate([bag.weights for bag in bags])
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    last_times, n_drawn = np.zeros(len(shingles)), 0
    min_times = np.full(len(bags) * size, np.inf)
    signatures = np.zeros(len(bags) * size, np.uint64)
    while len(shingles):
        draws_per_pass = max(_MIN_ARRIVALS_PER_PASS // len(shingles), 1)
        counters = np.arange(
            n_drawn + 1, n_drawn + draws_per_pass + 1, dtype=np.uint64
        )[:, None]
        random_bits = (mix(shingles + counters * HASH_BASE) >> 1).view(np.int64)
        registers = bag_ids * size + ((random_bits & 0xFFFFFF) * size >> 24)
        times = -np.log(((random_bits >> 24) + 0.5) * 2.0**-39) * mean_wait
        times[0] += last_times
        if draws_per_pass > 1:
            np.cumsum(times, axis=0, out=times)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        earliest = np.flatnonzero(min_times[registers] == times)
        signatures[registers.ravel()[earliest]] = shingles[earliest % len(shingles)]

        stop_times = min_times.reshape(-1, size).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_times[bag_ids])
        shingles = shingles[active]
        mean_wait = mean_wait[active]
        bag_ids = bag_ids[active]
        last_times = times[-1, active]
        n_drawn = n_drawn + draws_per_pass
    return signatures.reshape(-1, size)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a signed 64-bit key."""
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(signatures), 1))
    for column in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = mix(keys) + column
    return keys.view(np.int64)
