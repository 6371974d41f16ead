"""SentencePiece encoding (via batched Viterbi search) and decoding.

Each task splits its texts into words at boundaries no piece can span and encodes each distinct word
once. Words of equal length are batched into a matrix and processed one character per step. Long
words in small batches are encoded individually, with identical results. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    HASH_BASE,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    records,
    make_text_udf,
)
from blotter.llm.piece_model import SPACE_MARK, PieceModel

# Larger chunks put more words of each length into a Viterbi batch.
_CHUNK_BYTES = 2 << 20
_REMEMBERED_IDS = 1_000_000
# Each batched step has a fixed overhead, so long words are only worth batching if there are many.
_LONG_WORD, _FEW_WORDS = 64, 32
_STRETCH = 4_096


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip`` for every row.

    Duplicate rows are preserved. Null and empty texts have no tokens, and out-of-vocabulary
    characters fall back to UTF-8 bytes. ``round_trip`` is true if the ids decode to the original
    text, which holds unless it contains U+2581 (a space to SentencePiece). Ties between paths go
    to the one with the shorter last piece.
    """
    encoder = Encoder(model)

    def encode_and_check(texts: pa.StringArray) -> pa.StructArray:
        token_ids = encoder.encode(texts.to_pylist())
        round_trip = pc.equal(decode_ids(model, token_ids), texts)
        n_tokens = token_ids.value_lengths().cast(pa.int64())
        return records(n_tokens=n_tokens, token_ids=token_ids, round_trip=round_trip)

    schema = "n_tokens BIGINT, token_ids ARRAY<INT>, round_trip BOOLEAN"
    encoded = make_text_udf(encode_and_check, schema, _CHUNK_BYTES)("text")
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids``, which must belong to the model, and return ``doc_id`` and ``text``.

    Control tokens produce no text, and invalid UTF-8 becomes U+FFFD. The text is null if the list
    or any of its ids is null.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return decode_ids(model, token_ids)

    return encoded.select(
        "doc_id", F.arrow_udf(decode_batch, "STRING")("token_ids").alias("text")
    )


class Encoder:
    """Encodes texts in chunks, sharing a bounded cache of encoded words across chunks."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._forget()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        texts = [
            text and self._model.prefix + text.replace(SPACE_MARK, " ")
            for text in texts
        ]
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self._model.may_join(codes)
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(bounds * codes.itemsize), pa.py_buffer(codes)]
        indices = self._learn(
            pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        )
        starts = self._starts[indices]
        counts = self._counts[indices]
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(bounds, text_offsets)
        ]
        return to_list_array(token_offsets, self._ids[concat_ranges(starts, counts)])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        ids, starts, counts = _encode_words(
            self._model, pa.concat_arrays([self._words[n_cached:]])
        )
        self._starts = np.append(self._starts, starts + len(self._ids))
        self._ids, self._counts = np.append(self._ids, ids), np.append(
            self._counts, counts
        )
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), np.zeros(0, np.int32)
        self._starts = self._counts = np.zeros(0, np.int64)


def decode_ids(model: PieceModel, token_ids: pa.ListArray) -> pa.StringArray:
    """Decode each list of token ids to text."""
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    pieces = to_list_array(offsets, model.surfaces.take(token_ids.flatten()))
    joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
    texts = [
        None if raw is None else raw.decode(errors="replace").removeprefix(model.prefix)
        for raw in pc.if_else(token_ids.is_valid(), joined, None).to_pylist()
    ]
    return pa.array(texts, pa.string())


def _encode_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, ...]:
    """Encode UTF-32 words, returning flat token ids and each word's start offset and id count."""
    lengths = pc.binary_length(words).to_numpy() // 4
    offsets = lengths_to_offsets(lengths)
    codes = np.frombuffer(words.buffers()[2] or b"", np.uint32, offsets[-1])
    order = np.argsort(lengths, kind="stable")
    id_batches = [np.zeros(0, np.int32)]
    counts = np.zeros(len(words), np.int64)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        matrix = codes[offsets[rows, None] + np.arange(length)]
        if length > _LONG_WORD and len(rows) < _FEW_WORDS:
            pieces, on_path = map(
                np.array, zip(*(_viterbi_single(model, word) for word in matrix))
            )
        else:
            pieces, on_path = _viterbi_batch(model, matrix)
        ids, ids_per_piece = _with_byte_fallback(
            model, pieces[on_path], matrix[on_path]
        )
        id_batches.append(ids)
        counts[rows] = np.add.reduceat(
            ids_per_piece, lengths_to_offsets(on_path.sum(axis=1))[:-1]
        )
    starts = np.empty(len(words), np.int64)
    starts[order] = lengths_to_offsets(counts[order])[:-1]
    return np.concatenate(id_batches), starts, counts


def _viterbi_batch(
    model: PieceModel, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi search on a batch of equal-length words.

    Return the best piece ending at each character, and a mask of the pieces on the best path.
    """
    n_words, length = words.shape
    width = min(length, model.longest)
    codes = words.T.astype(np.uint64, order="C") + 1
    best = np.zeros((length + 1, n_words))
    backpointer = np.full((length + 1, n_words), model.no_piece, np.int32)
    # Row k holds the hash of the k characters before the current end position.
    hashes = np.zeros((width + 1, n_words), np.uint64)
    for end in range(1, length + 1):
        max_len = min(end, width)
        hashes[1 : max_len + 1] = (hashes[:max_len] + codes[end - 1]) * HASH_BASE
        hits, pieces = model.find(hashes[1 : max_len + 1].ravel())
        piece_lens = hits // n_words + 1
        rows = hits % n_words
        start = (end - piece_lens) * n_words + rows
        path_scores = best.take(start) + model.step_scores(
            backpointer.take(start), pieces
        )
        scores = np.full((max_len, n_words), -np.inf)
        scores.put(hits, path_scores)
        top = np.flatnonzero(scores.argmax(axis=0)[rows] + 1 == piece_lens)
        # No piece ends at an out-of-vocabulary character, so the search restarts after it.
        backpointer[end, rows[top]], best[end, rows[top]] = (
            pieces[top],
            path_scores[top],
        )

    on_path = np.zeros((length + 1, n_words), bool)
    rows = np.arange(n_words)
    ends = np.full(n_words, length)
    while len(rows):
        on_path[ends, rows] = True
        ends = ends - model.lengths[backpointer[ends, rows]]
        rows, ends = rows[ends > 0], ends[ends > 0]
    return backpointer[1:].T, on_path[1:].T


def _viterbi_single(
    model: PieceModel, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the ``_viterbi_batch`` search on one word, matching and scoring a window at a time."""
    best = [0.0] * (len(word) + 1)
    last_len = [1] * (len(word) + 1)
    latest_end = 0
    pieces = np.empty(len(word), np.int32)
    for pos in range(0, len(word), _STRETCH):
        # Extend the lattice back to cover the window's first piece and its predecessor.
        origin = max(pos - 2 * model.longest, 0)
        stop = pos + _STRETCH
        lattice = _build_lattice(model, word[origin:stop])
        window = lattice[pos + 1 - origin :]
        rows, columns = np.nonzero(window != model.no_piece)
        starts = pos + rows - columns
        ends = pos + rows + 1
        prev = lattice[starts - origin]
        steps = model.step_scores(
            prev.ravel(), window[rows, columns].repeat(model.longest)
        )
        for scores, start, end in zip(
            steps.reshape(prev.shape), starts.tolist(), ends.tolist()
        ):
            path_score = best[start] + scores.item(last_len[start] - 1)
            if end > latest_end or path_score > best[end]:
                best[end], last_len[end], latest_end = path_score, end - start, end
        pieces[pos:stop] = window[
            np.arange(len(window)), np.array(last_len[pos + 1 : stop + 1]) - 1
        ]

    on_path = np.zeros(len(word), bool)
    end = len(word)
    while end:
        on_path[end - 1] = True
        end -= last_len[end]
    return pieces, on_path


def _build_lattice(model: PieceModel, codes: np.ndarray) -> np.ndarray:
    """Build a lattice where [i, k] is the piece matching the k + 1 characters before position i."""
    lattice = np.full((len(codes) + 1, model.longest), model.no_piece, np.int32)
    hashes = np.zeros(len(codes) + 1, np.uint64)
    for column in range(min(model.longest, len(codes))):
        hashes = (hashes[:-1] + codes[column:] + 1) * HASH_BASE
        starts, pieces = model.find(hashes)
        lattice[starts + column + 1, column] = pieces
    return lattice


def _with_byte_fallback(
    model: PieceModel, pieces: np.ndarray, last_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand unknown characters to UTF-8 byte tokens, returning the ids and id count per piece."""
    is_unknown = pieces == model.no_piece
    codes = last_codes[is_unknown]
    ids_per_piece = np.ones(len(pieces), np.int64)
    ids_per_piece[is_unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], codes, side="right"
    )
    ids = np.repeat(pieces, ids_per_piece)
    utf8_bytes = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    ids[np.repeat(is_unknown, ids_per_piece)] = model.byte_ids[utf8_bytes]
    return ids, ids_per_piece
