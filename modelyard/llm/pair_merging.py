"""BPE encoding of byte strings: merge the lowest-ranked pair first, the leftmost on ties.

Short strings in a batch are merged in vectorised steps, as rows of a matrix. Long strings use a
heap, which takes O(n log n) time. A bounded cache keeps the most frequent encodings across batches.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.kernels import search_sorted_keys, sizes_to_offsets

# Strings are padded to the smallest bucket width that fits. Longer strings are never cached.
WIDTHS = (8, 12, 16, 32, 64)
CACHED_SPELLINGS = 1 << 15

_NO_MERGE_RANK = np.iinfo(np.int32).max


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges until no adjacent pair forms a token, and return the token ids."""
    size, get_rank = len(piece), ranks.get
    # Linked list indexed by each part's start offset: its end, and the start of the previous part.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = ((get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class BytePairEncoder:
    """BPE encoder over `tokens`, where a token's index is its rank. Each task gets its own copy."""

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.ranks = ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pairs, self.merged = np.array(
            [*merges, (1 << 62, _NO_MERGE_RANK)]
        ).T.copy()
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.byte_merges = self._merge_of(self.byte_ids[:, None], self.byte_ids)
        self.cached = self.tokens[:0]
        self.uses = np.zeros(0)
        self.spellings = pa.array([], pa.list_(pa.int32()))

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        idx, found = search_sorted_keys(self.pairs, left.astype(np.int64) << 32 | right)
        return np.where(found, self.merged[idx], _NO_MERGE_RANK).astype(np.int32)

    def _merge_together(self, pieces: pa.Array, width: int) -> pa.Array:
        """Encode one bucket. Ids are stored at their first byte; other slots and padding are -1."""
        sizes = np.asarray(pc.binary_length(pieces))[:, None]
        positions = np.arange(width + 1)
        data = np.zeros((len(sizes), width + 1), np.uint8)
        mask = positions < sizes
        data[mask] = np.frombuffer(pieces.buffers()[2], np.uint8, sizes.sum())
        ids = np.where(mask, self.byte_ids[data], -1).ravel()
        merges = np.where(
            positions < sizes - 1,
            self.byte_merges[data, np.roll(data, -1)],
            _NO_MERGE_RANK,
        )
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos = np.arange(-1, len(ids) - 1)
        rows = np.arange(len(sizes))
        ranks = merges.ravel()
        while len(rows):
            pos = rows * (width + 1) + merges.take(rows, axis=0).argmin(axis=1)
            can_merge = ranks[pos] < _NO_MERGE_RANK
            rows, pos = rows[can_merge], pos[can_merge]
            left = prev_pos[pos]
            removed = next_pos[pos]
            right = next_pos[next_pos[pos]]
            ids[pos], ids[removed], ranks[removed] = ranks[pos], -1, _NO_MERGE_RANK
            next_pos[pos], prev_pos[right] = right, pos
            ranks[left] = self._merge_of(ids[left], ids[pos])
            ranks[pos] = self._merge_of(ids[pos], ids[right])
        counts = (ids >= 0).reshape(len(sizes), -1).sum(axis=1)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), ids[ids >= 0]
        )

    def _spell_anew(self, pieces: pa.Array) -> pa.Array:
        vocab_ids = pc.index_in(pieces, self.tokens)
        buckets = np.where(
            vocab_ids.is_valid(), -1, np.searchsorted(WIDTHS, pc.binary_length(pieces))
        )
        offsets = np.arange(len(vocab_ids) - vocab_ids.null_count + 1, dtype=np.int32)
        encodings = [pa.ListArray.from_arrays(offsets, vocab_ids.drop_null())]
        for bucket, width in enumerate(WIDTHS):
            if len(indices := np.flatnonzero(buckets == bucket)):
                encodings.append(self._merge_together(pieces.take(indices), width))
        long_encodings = [
            merge_pairs(p.as_py(), self.ranks)
            for p in pieces.filter(buckets == len(WIDTHS))
        ]
        encodings.append(pa.array(long_encodings, self.spellings.type))
        return pa.concat_arrays(encodings).take(
            buckets.argsort(kind="stable").argsort()
        )

    def spell(self, pieces: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of `pieces`. In-vocabulary pieces are never split."""
        n_cached = len(self.cached)
        dict_array = pa.concat_arrays([self.cached, pieces]).dictionary_encode()
        distinct = dict_array.dictionary
        indices = dict_array.indices[n_cached:]
        encodings = pa.concat_arrays(
            [self.spellings, self._spell_anew(distinct[n_cached:])]
        )

        frequencies = np.bincount(indices, minlength=len(distinct)).astype(float)
        frequencies[:n_cached] += 0.9 * self.uses
        cacheable = np.flatnonzero(np.asarray(pc.binary_length(distinct)) <= WIDTHS[-1])
        top_idx = cacheable[frequencies[cacheable].argsort()[-CACHED_SPELLINGS:]]
        self.cached, self.spellings = distinct.take(top_idx), encodings.take(top_idx)
        self.uses = frequencies[top_idx]
        return np.asarray(encodings.take(indices).flatten())
