"""SentencePiece model file parsing and lookup tables for the Viterbi search."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np

from modelyard.functions.draws import mix_hash64
from modelyard.llm.kernels import (
    GOLDEN_RATIO_64,
    search_sorted_keys,
    sizes_to_offsets,
    list_positions,
)

# Enum values for piece types and model types in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for the model, piece, trainer and normaliser messages, respectively.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4

NO_PIECE = -1
_PAIR_BITS = 22


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value, shift, has_more = 0, 0, True
        while has_more:
            has_more, bits = divmod(message[position], 128)
            value, shift, position = value | bits << shift, shift + 7, position + 1
        return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def character_hashes(codes: np.ndarray) -> np.ndarray:
    return mix_hash64(codes + GOLDEN_RATIO_64)


def pair_slots(codes: np.ndarray) -> np.ndarray:
    """Return the hash table slot for each pair of adjacent characters."""
    hashes = (codes[:-1] * np.uint32(0x85EBCA6B) + codes[1:]) * np.uint32(0x9E3779B1)
    return hashes >> (32 - _PAIR_BITS)


@dataclass(frozen=True)
class PieceModel:
    """A model's `pieces`, `scores` and `types`, with word markers replaced by plain spaces."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    model_type: int
    dummy_prefix: bool

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a lossless unigram or BPE model: one with byte fallback and no normalisation."""
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer = dict(_parse_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normalizer = dict(_parse_protobuf_fields(dict(fields).get(_NORMALIZER, b"")))
        model = cls(
            [entry[_TEXT].decode().replace("▁", " ") for entry in entries],
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            [entry.get(_TYPE, NORMAL) for entry in entries],
            trainer.get(_MODEL_TYPE, UNIGRAM),
            bool(normalizer.get(_DUMMY_PREFIX, 1)),
        )
        if normalizer.get(_CHARACTER_MAP) or normalizer.get(_SQUEEZE_SPACES, 1):
            raise ValueError(
                f"{path} rewrites text before encoding it, which is not supported"
            )
        if model.model_type not in (UNIGRAM, BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                f"{path} is no unigram or BPE model with leading word markers"
            )
        if model.types.count(BYTE) != 256 or set(model.types) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                f"{path} must have byte pieces, and no user-defined or unused ones"
            )
        return model

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        special = {UNKNOWN: " ⁇ ".encode(), CONTROL: b""}
        return [
            (
                bytes.fromhex(piece[3:-1])
                if piece_type == BYTE
                else special.get(piece_type, piece.encode())
            )
            for piece, piece_type in zip(self.pieces, self.types)
        ]


class PiecePrefixIndex:
    """Sorted hashes of all piece prefixes, each mapped to a piece id if it is a complete piece."""

    def __init__(self, model: PieceModel):
        is_normal = np.array(model.types) == NORMAL
        self.lengths = np.where(is_normal, [len(piece) for piece in model.pieces], 1)
        self.scores = np.append(np.where(is_normal, model.scores, -np.inf), -np.inf)
        codes = code_points(
            "".join(piece for piece, include in zip(model.pieces, is_normal) if include)
        )
        ids = np.flatnonzero(is_normal)
        sizes = self.lengths[is_normal]
        char_hashes = character_hashes(codes)
        starts = sizes_to_offsets(sizes)[:-1]

        self.hashes = np.where(is_normal, np.uint64(0), GOLDEN_RATIO_64)
        keys = []
        for position in range(sizes.max()):
            active_ids = ids[sizes > position]
            next_hashes = char_hashes[starts[sizes > position] + position]
            self.hashes[active_ids] = (
                self.hashes[active_ids] * GOLDEN_RATIO_64 + next_hashes
            )
            keys.append(self.hashes[active_ids])
        self.keys = np.unique(np.concatenate(keys))
        self.ids = np.full(len(self.keys), NO_PIECE, np.int32)
        self.ids[np.searchsorted(self.keys, self.hashes[ids])] = ids

        self.pair_occurs = np.zeros(1 << _PAIR_BITS, bool)
        self.pair_occurs[pair_slots(codes)[list_positions(sizes)[1:] > 0]] = True

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece id for each substring hash, and whether it matches any piece prefix."""
        idx, found = search_sorted_keys(self.keys, hashes)
        return np.where(found, self.ids[idx], NO_PIECE), found


class MergeOrder:
    """Determines which pieces of a BPE model can be adjacent.

    BPE produces the only segmentation of a word in which every adjacent pair, encoded in isolation,
    yields the same two pieces. To check this, each piece's merge history is recorded: its `first`
    and `last` part and the `next_score` at every step.
    """

    def __init__(self, model: PieceModel, prefix_index: PiecePrefixIndex):
        self.keys = prefix_index
        ids = {
            piece: i for i, piece in enumerate(model.pieces) if model.types[i] == NORMAL
        }
        scores = {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
        unk_id = model.types.index(UNKNOWN)
        shape = (len(model.pieces), prefix_index.lengths.max())
        self.first = np.full(shape, unk_id, np.int32)
        self.last = np.full(shape, unk_id, np.int32)
        self.next_score = np.full(shape, -np.inf, np.float32)
        self.reachable = np.ones(len(model.pieces), bool)
        for piece, piece_id in ids.items():
            parts = list(piece)
            for step in range(len(piece)):
                self.first[piece_id, step] = ids.get(parts[0], unk_id)
                self.last[piece_id, step] = ids.get(parts[-1], unk_id)
                pair_scores = [
                    scores.get(left + right, -np.inf) for left, right in pairwise(parts)
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                self.next_score[piece_id, step], pos = best_score, pair_scores.index(
                    best_score
                )
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self.reachable[piece_id] = len(parts) == 1
        self.shifts = GOLDEN_RATIO_64 ** prefix_index.lengths.astype(np.uint64)

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses the boundary, replaying by highest score, then leftmost."""
        allowed = self.reachable[right]
        pending = np.arange(len(left))
        left_step = np.zeros(len(left), np.int64)
        right_step = np.zeros(len(left), np.int64)
        while len(pending):
            tail = self.last[left, left_step]
            head = self.first[right, right_step]
            pair_hashes = (
                self.keys.hashes[tail] * self.shifts[head] + self.keys.hashes[head]
            )
            cross_score = self.keys.scores[self.keys.probe(pair_hashes)[0]]
            left_score = self.next_score[left, left_step]
            right_score = self.next_score[right, right_step]
            crosses = (cross_score > left_score) & (cross_score >= right_score)
            allowed[pending[crosses]] = False
            active = ~crosses & (np.maximum(left_score, right_score) > -np.inf)
            left_step = (left_step + (left_score >= right_score))[active]
            right_step = (right_step + (left_score < right_score))[active]
            pending = pending[active]
            left = left[active]
            right = right[active]
        return allowed
