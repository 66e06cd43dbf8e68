"""SentencePiece encoding and decoding, using a batched Viterbi search in NumPy.

Text is split into words wherever no piece can span two adjacent characters, and the distinct words
in a batch are grouped by length. Each group is processed one character position at a time:
substring hashes are looked up in the sorted prefix index, and a vectorised argmax over the pieces
ending at each position gives the backpointer.

This is sufficient for unigram models. BPE scores are merge ranks and are not additive, so for BPE
the search also rejects transitions between pieces that merging would never make adjacent. In both
cases the token ids match the model's definition.
"""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import SLICE_BYTES, column, with_outputs
from modelyard.llm.kernels import GOLDEN_RATIO_64, as_strings, sizes_to_offsets, runs
from modelyard.llm.piece_model import (
    BPE,
    NO_PIECE,
    UNKNOWN,
    MergeOrder,
    PiecePrefixIndex,
    PieceModel,
    character_hashes,
    code_points,
    pair_slots,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Subtracted from the minimum piece score to score unknown characters, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_CACHE_BITS = 20


def default_model_path() -> str:
    """Return the default model's path, based on the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class _TransitionCache:
    """Fixed-size, per-task cache of `MergeOrder.can_follow` results."""

    def __init__(self, merges: MergeOrder):
        self.merges = merges

    @cached_property
    def pairs(self) -> np.ndarray:
        return np.full(1 << _CACHE_BITS, -1, np.int64)

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Each entry stores the result in its lowest bit and the pair key in the remaining bits.
        key = left.astype(np.int64) << 31 | right
        slot = (key.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _CACHE_BITS).view(
            np.int64
        )
        entry = self.pairs[slot]
        if len(misses := np.flatnonzero(entry >> 1 != key)):
            entry[misses] = key[misses] << 1 | self.merges.can_follow(
                left[misses], right[misses]
            )
            self.pairs[slot[misses]] = entry[misses]
        return entry & 1 == 1


class SentencePieceTokenizer:
    """Encodes and decodes whole texts with the pretrained model at `path`.

    Encoding is lossless. To preserve the round trip, a literal U+2581, which SentencePiece would
    treat as a space, is encoded with byte fallback like any unknown character.
    """

    def __init__(self, path: str | None = None):
        model = PieceModel.read(path or default_model_path())
        self.keys = PiecePrefixIndex(model)
        self.unknown = model.types.index(UNKNOWN)
        self.merges = MergeOrder(model, self.keys) if model.model_type == BPE else None
        self.prefix = " " if model.dummy_prefix else ""
        self.scores = self.keys.scores.copy()
        self.scores[self.unknown] = min(model.scores) - UNKNOWN_PENALTY
        self.byte_ids = np.array(
            [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.surfaces = pa.array(model.surfaces(), pa.large_binary())

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `token_ids`, `n_tokens` and `round_trip`, replacing input columns with those names.

        `round_trip` is true if decoding the ids reproduces the text. Empty text yields no ids and
        null text yields null. Ties between segmentations are broken by the longer final piece.
        Duplicate rows are preserved.
        """
        transitions = self.merges and _TransitionCache(self.merges)

        def kernel(texts: pa.Array) -> tuple:
            ids = self._encode(texts, transitions)
            round_trip = pc.equal(self._decode(ids), texts).fill_null(True)
            return ids, ids.value_lengths().fill_null(0), round_trip

        schema = "token_ids array<int>, n_tokens long, round_trip boolean"
        return with_outputs(docs, kernel, schema, [column(text_column).cast("string")])

    def decode(self, ids: Column | str) -> Column:
        """Decode arrays of piece ids to text. A null array decodes to null.

        Control ids are skipped, null and unknown ids become " ⁇ ", and invalid UTF-8
        sequences become U+FFFD.
        """

        @F.arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                offsets = sizes_to_offsets(
                    np.asarray(batch.value_lengths().fill_null(0))
                )[:-1]
                for start, count in zip(*runs(offsets // SLICE_BYTES)):
                    yield self._decode(batch.slice(start, count))

        return decode_pieces(ids)

    def _encode(
        self, texts: pa.Array, transitions: _TransitionCache | None
    ) -> pa.Array:
        prefixed = [text and self.prefix + text for text in as_strings(texts)]
        codes = code_points("".join(prefixed))
        bounds = sizes_to_offsets([len(text) for text in prefixed])
        splits = np.ones(len(codes) + 1, bool)
        splits[1:-1] = ~self.keys.pair_occurs[pair_slots(codes)]
        splits[bounds] = True
        splits = np.flatnonzero(splits)
        buffers = [None, pa.py_buffer(4 * splits), pa.py_buffer(codes)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        word_ids = np.asarray(words.indices)
        occurrence_idx = np.zeros(len(words.dictionary), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))

        lengths = np.diff(splits)[occurrence_idx]
        order = np.argsort(lengths)
        encodings = [pa.array([], pa.list_(pa.int32()))]
        for begin, count in zip(*runs(lengths[order])):
            starts = splits[occurrence_idx[order[begin : begin + count]]]
            bucket = codes[starts + np.arange(lengths[order[begin]])[:, None]]
            encodings.append(
                self._spell(bucket, self._viterbi(self._lattice(bucket), transitions))
            )
        encoded = pa.concat_arrays(encodings).take(np.argsort(order)[word_ids])
        offsets = np.asarray(encoded.offsets)[np.searchsorted(splits, bounds)]
        return pa.ListArray.from_arrays(offsets, encoded.values, mask=texts.is_null())

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the piece lattice, indexed by (end, start, word), from a matrix of word columns.

        The start axis covers the `max_length` characters up to each end position, earliest first.
        """
        (length, n_words), char_hashes = words.shape, character_hashes(words.ravel())
        max_length = min(length, self.keys.lengths.max())
        lattice = np.full((max_length, words.size), NO_PIECE, np.int32)
        ends, hashes = np.arange(words.size), char_hashes
        for size in range(1, max_length + 1):
            lattice[-size, ends], can_extend = self.keys.probe(hashes)
            can_extend &= ends + n_words < words.size
            ends = ends[can_extend] + n_words
            hashes = hashes[can_extend] * GOLDEN_RATIO_64 + char_hashes[ends]
        lattice[-1, lattice[-1] == NO_PIECE] = self.unknown
        return lattice.reshape(max_length, length, n_words).swapaxes(0, 1)

    def _viterbi(
        self, lattice: np.ndarray, transitions: _TransitionCache | None
    ) -> np.ndarray:
        """Return backpointers: the last piece on the best path to each position of each word."""
        length, max_length, n_words = lattice.shape
        best_scores = np.zeros((max_length + length, n_words))
        backptrs = np.full(best_scores.shape, self.unknown, np.int32)
        word_idx = np.arange(n_words)
        for position, pieces in enumerate(lattice):
            starts = slice(position, position + max_length)
            scores = best_scores[starts] + self.scores[pieces]
            if transitions:
                pieces = np.ascontiguousarray(pieces)
                edges = np.flatnonzero(pieces != NO_PIECE)
                allowed = transitions.allowed(
                    backptrs[starts].ravel()[edges], pieces.ravel()[edges]
                )
                scores.ravel()[edges[~allowed]] = -np.inf
            start = scores.argmax(axis=0)
            best_scores[starts.stop], backptrs[starts.stop] = (
                scores[start, word_idx],
                pieces[start, word_idx],
            )
        return backptrs[max_length:]

    def _spell(self, words: np.ndarray, backptrs: np.ndarray) -> pa.Array:
        """Backtrack to recover the piece ids, applying byte fallback to unknown characters."""
        is_piece_end = np.zeros(backptrs.shape, bool)
        word_idx = np.arange(backptrs.shape[1])
        position = np.full(backptrs.shape[1], len(backptrs) - 1)
        while len(word_idx):
            is_piece_end[position, word_idx] = True
            position = position - self.keys.lengths[backptrs[position, word_idx]]
            word_idx = word_idx[position >= 0]
            position = position[position >= 0]
        ids = backptrs.T[is_piece_end.T]
        offsets = sizes_to_offsets(is_piece_end.sum(axis=0))
        if (is_unknown := ids == self.unknown).any():
            codes = words.T[is_piece_end.T][is_unknown]
            widths = np.ones(len(ids), np.int64)
            widths[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], codes, side="right"
            )
            utf8 = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
            ids = ids.repeat(widths)
            offsets = sizes_to_offsets(widths)[offsets]
            ids[is_unknown.repeat(widths)] = self.byte_ids[utf8]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = np.asarray(id_lists.flatten().fill_null(self.unknown))
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        _, offsets, data = self.surfaces.take(ids).buffers()
        bounds = sizes_to_offsets(np.asarray(id_lists.value_lengths().fill_null(0)))
        bounds, data = (
            np.frombuffer(offsets, np.int64)[bounds].tolist(),
            data.to_pybytes(),
        )
        texts = (
            data[start:stop].decode(errors="replace")
            for start, stop in pairwise(bounds)
        )
        texts = [text.removeprefix(self.prefix) for text in texts]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))
