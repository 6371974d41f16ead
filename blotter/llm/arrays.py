"""NumPy and Arrow helpers for code that runs on executors.

Variable-length lists are stored as a flat array plus ``offsets``, as in Arrow: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per character, so texts are processed in chunks.
CHUNK_BYTES = 1 << 19

HASH_BASE = 0x9E3779B97F4A7C15


def iter_chunks(*texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with about ``limit`` bytes of text each. A single text is never split."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() + 64 for column in texts
    )
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def make_text_udf(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` in chunks, treating nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunks(texts, limit=limit)]
        )

    # Marked nondeterministic only to stop Spark inlining the UDF into filters and running it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df``, sized by its string columns, to any number of output rows."""
    text_cols = [name for name, dtype in df.dtypes if dtype == "string"]

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(*(batch[name] for name in text_cols), limit=limit):
                yield func(batch[chunk])

    return df.mapInArrow(map_batches, schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``values[start:end]``. Cost is independent of span length."""
    powers = np.cumprod(np.full(len(values) + 1, HASH_BASE, np.uint64))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + 1) * powers[:-1], out=sums[1:])
    # Divide by the power at the span's start to make the hash position-independent.
    mod_inverse = pow(HASH_BASE, -len(values), 1 << 64)
    return mix((sums[ends] - sums[starts]) * powers[len(values) - starts] * mod_inverse)


def hash_ngrams(
    values: np.ndarray, ngram_size: int, seed: int = HASH_BASE
) -> np.ndarray:
    """Hash every n-gram of ``values``. The high bits of each hash are the best mixed."""
    num_ngrams = max(len(values) - ngram_size + 1, 0)
    hashes = np.full(num_ngrams, seed, np.uint64)
    for offset in range(ngram_size):
        hashes += values[offset : offset + num_ngrams]
        hashes *= HASH_BASE
    return hashes


class SortedHashIndex:
    """Index over distinct, ascending 64-bit hashes. High bits select where a linear probe starts."""

    def __init__(self, keys: np.ndarray):
        self._count = len(keys)
        self._shift = 63 - len(keys).bit_length()
        self._keys = np.append(keys, ~np.uint64(0))
        slots = (keys >> self._shift).view(np.int64)
        keys_per_slot = np.bincount(slots, minlength=1 << (64 - self._shift))
        self._first = lengths_to_offsets(keys_per_slot).astype(np.int32)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the probes that match a key, and the indices of those keys."""
        positions = self._first.take((probes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        candidates = self._keys.take(positions)
        pending = np.flatnonzero(candidates < probes)
        while len(pending):
            positions[pending] += 1
            candidates[pending] = next_keys = self._keys.take(positions[pending])
            pending = pending[next_keys < probes[pending]]
        matched = np.flatnonzero((candidates == probes) & (positions < self._count))
        return matched, positions[matched]


@dataclass(frozen=True)
class Characters:
    """Flattened code points for a batch of texts, each padded with a space on both sides."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        joined = "".join([f" {text} " for text in texts])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        return cls(codes, lengths_to_offsets([len(text) + 2 for text in texts]))

    def mapped(self, func: Callable[[str], object], dtype: type = bool) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self.codes.max(initial=127) + 1, dtype)
        distinct_codes = np.union1d(np.arange(128), self.codes[self.codes > 127])
        lookup_table[distinct_codes] = [
            func(chr(code)) for code in distinct_codes.tolist()
        ]
        return lookup_table.take(self.codes)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of true runs in ``mask``, which must be false for spaces."""
        boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        return boundaries[::2], boundaries[1::2]

    def words(
        self, is_word_char: Callable[[str], bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of word hashes and each text's offsets into it."""
        starts, ends = self.runs(self.mapped(is_word_char))
        return hash_spans(self.codes, starts, ends), np.searchsorted(
            starts, self.offsets
        )
