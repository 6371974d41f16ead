"""Load a SentencePiece model file into arrays for batched Viterbi search."""

import struct
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from blotter.errors import InputError
from blotter.llm.arrays import HASH_BASE, SortedHashIndex, hash_ngrams

SPACE_MARK = "▁"

# Protobuf field numbers and enum values of the model file format.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_UNIGRAM, _BYTE_PAIR = 1, 2
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES = 2, 3, 4

_PAIR_BITS = 20
_NO_MERGE_RANK = np.iinfo(np.int32).max


def load_piece_model(path: str | Path, by_scores: bool = False) -> "PieceModel":
    """Load a unigram or BPE model with byte fallback and no text normalisation.

    Other models raise ``InputError`` because they cannot round-trip text. ``by_scores`` treats the
    scores of a BPE model as unigram scores.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECES
    ]
    trainer, normaliser = (
        dict(_iter_protobuf_fields(dict(fields)[spec]))
        for spec in (_TRAINER, _NORMALISER)
    )
    kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if (
        model_type not in (_UNIGRAM, _BYTE_PAIR)
        or trainer.get(_SPACE_AS_SUFFIX)
        or normaliser.get(_CHARACTER_MAP)
        or normaliser.get(_SQUEEZE_SPACES, 1)
        or set(kinds) - {_CONTROL} != {_NORMAL, _UNKNOWN, _BYTE}
    ):
        raise InputError(
            f"{path} must be a unigram or byte-pair model with byte fallback, "
            "without normalisation and without user-defined pieces."
        )
    return PieceModel(
        texts=[entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        kinds=kinds,
        prefix=" " if normaliser.get(_ADD_PREFIX, 1) else "",
        merges_pairs=model_type == _BYTE_PAIR and not by_scores,
    )


class PieceModel:
    """A SentencePiece vocabulary indexed by id and hash, with scores for Viterbi search."""

    def __init__(
        self,
        texts: list[str],
        scores: list[float],
        kinds: list[int],
        prefix: str,
        merges_pairs: bool,
    ):
        vocab = {text: id_ for id_, text in enumerate(texts) if kinds[id_] == _NORMAL}
        self.prefix = prefix
        self.scores = np.array(scores)
        self.no_piece = kinds.index(_UNKNOWN)
        self.lengths = np.array(
            [len(t) if k == _NORMAL else 1 for t, k in zip(texts, kinds)]
        )
        self.longest = int(self.lengths.max())
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.surfaces = pa.array(
            list(map(_surface_bytes, texts, kinds)), pa.large_binary()
        )

        self.hashes = np.array([_piece_hash(text) for text in texts], np.uint64)
        ids = np.fromiter(vocab.values(), np.int32)
        self._id_of_key = ids[np.argsort(self.hashes[ids])]
        self._keys = SortedHashIndex(self.hashes[self._id_of_key])
        self._pair_in_piece = np.zeros(1 << _PAIR_BITS, bool)
        pairs = {a + b for text in vocab for a, b in pairwise(text)}
        self._pair_in_piece[
            [_piece_hash(pair) >> (64 - _PAIR_BITS) for pair in pairs]
        ] = True
        self._merges = _MergeOrder(self, vocab) if merges_pairs else None

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up substring hashes and return the positions and piece ids of the matches."""
        positions, keys = self._keys.find(hashes)
        return positions, self._id_of_key[keys]

    def may_join(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of adjacent code point pairs, false only if no piece contains the pair."""
        slots = hash_ngrams(codes + 1, 2, seed=0) >> (64 - _PAIR_BITS)
        return self._pair_in_piece[slots.view(np.int64)]

    def step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition score of each piece given its predecessor in ``prev_pieces``."""
        if self._merges is None:
            return self.scores[pieces]
        return np.where(self._merges.stay_apart(self, prev_pieces, pieces), 0, -np.inf)


class _MergeOrder:
    """Checks whether two pieces can be adjacent in a BPE encoding.

    A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the
    encoding of its own text. That encoding is thus the only path through a word with finite score.
    """

    def __init__(self, model: PieceModel, vocab: dict[str, int]):
        self._rank = np.unique(-model.scores, return_inverse=True)[1].astype(np.int32)
        self._shift = np.array(
            [pow(HASH_BASE, int(n), 1 << 64) for n in model.lengths], np.uint64
        )
        # Merge history per piece: the first part, last part and next merge rank at each step.
        shape = (len(model.scores), model.longest)
        self._first, self._last = (
            np.full(shape, model.no_piece, np.int32) for _ in range(2)
        )
        self._next_merge = np.full(shape, _NO_MERGE_RANK, np.int32)
        self._arises = np.zeros(len(model.scores), bool)
        self._asked = self._answers = None
        ranks = {text: int(self._rank[id_]) for text, id_ in vocab.items()}
        for text, id_ in vocab.items():
            parts = list(text)
            for step in range(len(text)):
                self._first[id_, step], self._last[id_, step] = (
                    vocab[parts[0]],
                    vocab[parts[-1]],
                )
                merge_ranks = [
                    ranks.get(a + b, _NO_MERGE_RANK) for a, b in pairwise(parts)
                ]
                self._next_merge[id_, step] = rank = min(
                    merge_ranks, default=_NO_MERGE_RANK
                )
                if rank == _NO_MERGE_RANK:
                    break
                pos = merge_ranks.index(rank)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._arises[id_] = len(parts) == 1

    def stay_apart(
        self, model: PieceModel, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair is the BPE encoding of its text, caching recent results."""
        if self._asked is None:
            self._asked = np.full(1 << _PAIR_BITS, -1, np.int64)
            self._answers = np.zeros(1 << _PAIR_BITS, bool)
        pairs = left.astype(np.int64) << 32 | right
        slots = (pairs.view(np.uint64) * HASH_BASE >> (64 - _PAIR_BITS)).view(np.int64)
        is_valid = self._answers[slots]
        misses = np.flatnonzero(self._asked[slots] != pairs)
        if len(misses):
            distinct, inverse = np.unique(pairs[misses], return_inverse=True)
            is_valid[misses] = self._replay(
                model, distinct >> 32, distinct & 0xFFFFFFFF
            )[inverse]
            self._asked[slots[misses]] = pairs[misses]
            inserted = misses[self._asked[slots[misses]] == pairs[misses]]
            self._answers[slots[inserted]] = is_valid[inserted]
        return is_valid

    def _replay(
        self, model: PieceModel, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Replay both pieces' merges, rejecting pairs where a cross-boundary merge comes first."""
        is_valid = self._arises[right]
        rows = np.flatnonzero(is_valid & (left != model.no_piece))
        left_step = right_step = np.zeros(len(rows), np.int64)
        while len(rows):
            left_index = (left[rows], left_step)
            right_index = (right[rows], right_step)
            tail = self._last[left_index]
            head = self._first[right_index]
            hits, merged = model.find(
                model.hashes[tail] * self._shift[head] + model.hashes[head]
            )
            cross_rank = np.full(len(rows), _NO_MERGE_RANK)
            cross_rank[hits] = self._rank[merged]
            left_rank = self._next_merge[left_index]
            right_rank = self._next_merge[right_index]
            # Ties in rank go to the leftmost merge.
            crosses_boundary = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_valid[rows[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left_step = (left_step + (left_rank <= right_rank))[is_active]
            right_step = (right_step + (left_rank > right_rank))[is_active]
            rows = rows[is_active]
        return is_valid


def _piece_hash(text: str) -> int:
    return reduce(
        lambda acc, char: (acc + ord(char) + 1) * HASH_BASE % (1 << 64), text, 0
    )


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(text[3:5])
    return {_CONTROL: "", _UNKNOWN: " ⁇ "}.get(kind, text).encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
