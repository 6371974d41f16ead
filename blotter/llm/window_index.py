"""A locality-sensitive hashing (LSH) index for fuzzy matching of benchmark items in texts.

Matches tolerate word insertions, deletions and substitutions. The CGK embedding (Chakraborty,
Goldenberg and Koucky, 2016) maps a small edit distance to a small Hamming distance with a random
walk: each step emits the current word, and a hash of the word and step decides whether to advance.
Two walks misaligned by an edit soon resynchronize. Each hash table samples a few steps of one walk,
and tables are added until the target recall is reached. Every collision is then verified with the
exact edit distance.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from blotter.llm.arrays import (
    HASH_BASE,
    Characters,
    SortedHashIndex,
    hash_ngrams,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

# Walks diverge on long items, so those are indexed in chunks. If an item is within the allowed edit
# ratio, so is at least one of its chunks. Each window size maps to one bit of a 64-bit mask.
_MAX_WINDOW = 64
_SAMPLED_STEPS = 4
_TRIAL_EDITS, _TRIAL_TABLES = 100, 128
_WALK_BATCH_SIZE = 1 << 16
_PADDING = 0


def hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all case-folded alphanumeric words, and each text's offsets."""
    return Characters.of([text.casefold() for text in texts]).words(str.isalnum)


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any span of ``text`` (Myers, 1999)."""
    position_masks = defaultdict(int)
    for i, word in enumerate(pattern):
        position_masks[word] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        match_mask = position_masks.get(word, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return min_distance


class RandomWalks:
    """Independent random walks over windows of ``size`` words, one for each hash table."""

    def __init__(self, size: int, num_tables: int, rng: np.random.Generator):
        self.tables = num_tables
        # A walk advances every other step on average, so steps past 2 * size mostly emit padding.
        self._coins = rng.integers(0, 1 << 64, (2 * size, num_tables, 1), np.uint64) | 1
        sampled_steps = rng.integers(0, 2 * size, (num_tables, _SAMPLED_STEPS))
        self._samplers = [
            np.flatnonzero((sampled_steps == step).any(axis=1))
            for step in range(2 * size)
        ]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one row per table and one column per window."""
        words = np.pad(windows, ((0, 0), (0, 1)), constant_values=_PADDING)
        positions = np.tile(np.arange(0, words.size, words.shape[1]), (self.tables, 1))
        keys = np.tile(
            mix(np.arange(self.tables, dtype=np.uint64) + 1)[:, None], len(windows)
        )
        for multipliers, table_ids in zip(self._coins, self._samplers):
            emitted = words.take(positions)
            keys[table_ids] = (keys[table_ids] + emitted[table_ids]) * HASH_BASE
            emitted *= multipliers
            emitted >>= 63
            positions += emitted.view(np.int64)
        return keys


def estimate_num_tables(
    size: int, num_edits: int, recall: float, rng: np.random.Generator
) -> int:
    """Estimate the tables needed to reach ``recall`` on windows with ``num_edits`` random edits."""
    if not num_edits:
        return 1
    originals = rng.integers(1, 1 << 64, (_TRIAL_EDITS, size + num_edits), np.uint64)
    edited = originals.tolist()
    for words in edited:
        for position in sorted(
            rng.choice(size, num_edits, replace=False).tolist(), reverse=True
        ):
            removed, added = [(1, 1), (1, 0), (0, 1)][rng.integers(3)]
            words[position : position + removed] = [
                int(rng.integers(1, 1 << 63))
            ] * added
    walks = RandomWalks(size, _TRIAL_TABLES, rng)
    windows = np.array([words[:size] for words in edited], np.uint64)
    collisions = (walks.keys(originals[:, :size]) == walks.keys(windows)).sum(axis=0)
    miss_rates = 1 - np.maximum(collisions, 0.5) / _TRIAL_TABLES
    num_tables = 1
    while np.mean(miss_rates**num_tables) > 1 - recall:
        num_tables += 1 + num_tables // 16
    return num_tables


class _HashTables:
    """The LSH tables for all items or item chunks of the same size."""

    def __init__(self, windows: np.ndarray, item_ids: np.ndarray, walks: RandomWalks):
        self._walks = walks
        self._step = max(_WALK_BATCH_SIZE // walks.tables, 1)
        keys = np.hstack([keys for _, keys in self._keys_of(windows)]).ravel()
        order = np.argsort(keys)
        unique_keys, counts = np.unique(keys[order], return_counts=True)
        self._keys = SortedHashIndex(unique_keys)
        self._offsets = lengths_to_offsets(counts).astype(np.int32)
        self._items = item_ids[order % len(item_ids)].astype(np.int32)

    def collisions(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of window indices and the ids of the items they share a key with."""
        for batch_start, keys in self._keys_of(windows):
            flat_indices, key_ids = self._keys.find(keys.ravel())
            starts = self._offsets[key_ids]
            counts = self._offsets[key_ids + 1] - self._offsets[key_ids]
            window_ids = np.repeat(batch_start + flat_indices % keys.shape[1], counts)
            yield np.divmod(
                np.unique(
                    window_ids << 32 | self._items[concat_ranges(starts, counts)]
                ),
                1 << 32,
            )

    def _keys_of(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for batch_start in range(0, len(windows), self._step):
            yield batch_start, self._walks.keys(
                windows[batch_start : batch_start + self._step]
            )


class WindowIndex:
    """Finds occurrences of ``items`` with at most ``max_edit_ratio`` of their words edited.

    Exact matches are always found, and there are no false positives. ``recall`` is the probability
    of finding an item with the maximum allowed edits. Items shorter than ``min_words`` are skipped.
    """

    def __init__(
        self, items: Sequence[str], max_edit_ratio: float, recall: float, min_words: int
    ):
        self._edit_share = max_edit_ratio
        self._words, self._offsets = hash_words(items)
        chunks_by_size = defaultdict(list)
        for item_id in np.flatnonzero(
            np.diff(self._offsets) >= max(min_words, 1)
        ).tolist():
            words = self._item(item_id)
            for chunk in np.array_split(words, math.ceil(len(words) / _MAX_WINDOW)):
                chunks_by_size[len(chunk)].append((chunk, item_id))

        self._tables, ngrams = {}, defaultdict(list)
        for size, chunks in chunks_by_size.items():
            windows, item_ids = map(np.array, zip(*chunks))
            rng = np.random.default_rng(size)
            walks = RandomWalks(
                size, estimate_num_tables(size, self._edits(size), recall, rng), rng
            )
            self._tables[size] = _HashTables(windows, item_ids, walks)
            n = self._gram_size(size)
            ngrams[n] += [(hash_ngrams(window, n), size) for window in windows]
        self._grams = {n: _size_masks_by_gram(entries) for n, entries in ngrams.items()}

    def search(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """Return one dict per text, mapping matched item indices to their minimum edit distance."""
        words, offsets = hash_words(texts)
        matches = [{} for _ in texts]
        for text_id, item_id, first_start, last_start in self._candidates(
            words, offsets
        ):
            pattern = self._item(item_id).tolist()
            max_edits = self._edits(len(pattern))
            low = max(first_start - len(pattern) - max_edits, offsets[text_id])
            high = min(
                last_start + 2 * (len(pattern) + max_edits), offsets[text_id + 1]
            )
            distance = substring_edit_distance(pattern, words[low:high].tolist())
            if distance <= matches[text_id].get(item_id, max_edits):
                matches[text_id][item_id] = distance
        return matches

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return (text id, item id, first start, last start) per cluster of colliding windows."""
        starts, item_ids = [np.zeros(0, int)], [np.zeros(0, int)]
        for size, candidate_starts in self._promising_starts(words, offsets):
            positions = candidate_starts[:, None] + np.arange(size)
            text_ends = offsets[
                np.searchsorted(offsets, candidate_starts, side="right"), None
            ]
            windows = np.where(
                positions < text_ends, words.take(positions, mode="clip"), _PADDING
            )
            for window_ids, batch_item_ids in self._tables[size].collisions(windows):
                starts.append(candidate_starts[window_ids])
                item_ids.append(batch_item_ids)
        starts, item_ids = np.concatenate(starts), np.concatenate(item_ids)
        order = np.lexsort((starts, item_ids))
        starts, item_ids = starts[order], item_ids[order]
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(item_ids) != 0)
            | (np.diff(text_ids) != 0)
            | (np.diff(starts) > 256)
        )
        first = np.flatnonzero(is_boundary[:-1])
        last = np.flatnonzero(is_boundary[1:])
        return zip(
            *(
                a.tolist()
                for a in (text_ids[first], item_ids[first], starts[first], starts[last])
            )
        )

    def _promising_starts(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each window size with the start offsets that pass the n-gram count filter.

        An edit changes at most n of an item's n-grams, so a match contains a known minimum number
        of n-grams that occur in items of its size. The filter has no false negatives.
        """
        for n, (ngram_index, size_masks) in self._grams.items():
            hit_positions, ngram_ids = ngram_index.find(hash_ngrams(words, n))
            hit_masks = size_masks[ngram_ids]
            for size in (size for size in self._tables if self._gram_size(size) == n):
                hits = hit_positions[(hit_masks >> (size - 1) & 1).astype(bool)]
                min_hits = self._intact_grams(size, n)
                max_span = size + self._edits(size) - n
                earliest = hits[min_hits - 1 :] - max_span
                dense_runs = np.flatnonzero(earliest <= hits[: len(earliest)])
                if len(dense_runs):
                    latest = hits[dense_runs]
                    text_start = offsets[
                        np.searchsorted(offsets, latest, side="right") - 1
                    ]
                    previous_end = np.append(0, latest[:-1] + 1)
                    low = np.maximum.reduce(
                        [earliest[dense_runs], text_start, previous_end]
                    )
                    yield size, concat_ranges(low, latest + 1 - low)

    def _item(self, item_id: int) -> np.ndarray:
        return self._words[self._offsets[item_id] : self._offsets[item_id + 1]]

    def _edits(self, size: int) -> int:
        return math.floor(size * self._edit_share + 1e-9)

    def _intact_grams(self, size: int, n: int) -> int:
        return size - n + 1 - n * self._edits(size)

    def _gram_size(self, size: int) -> int:
        return next(n for n in (3, 2, 1) if self._intact_grams(size, n) > 0)


def _size_masks_by_gram(
    entries: list[tuple[np.ndarray, int]],
) -> tuple[SortedHashIndex, np.ndarray]:
    """Index the distinct n-gram hashes, each with a bitmask of the window sizes it occurs in."""
    unique_hashes, inverse = np.unique(
        np.concatenate([ngrams for ngrams, _ in entries]), return_inverse=True
    )
    bits = [
        np.full(len(ngrams), 1 << (size - 1), np.uint64) for ngrams, size in entries
    ]
    masks = np.zeros(len(unique_hashes), np.uint64)
    np.bitwise_or.at(masks, inverse, np.concatenate(bits))
    return SortedHashIndex(unique_hashes), masks
