"""Word tokenization and hashing. Words are split on ASCII whitespace and are not normalized."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.draws import mix_hash64
from modelyard.llm.kernels import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    list_parent_indices,
    list_positions,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim the ends. Null becomes an empty string."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, indexed across the batch: word i is `data[starts[i]:ends[i]]`.

    Text t contains the words from `offsets[t]` up to, but excluding, `offsets[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, the sum of the hashes of its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * list_positions(
            chunk_counts
        )
        bytes_left = (np.repeat(self.ends, chunk_counts) - chunk_starts).view(np.uint64)
        values = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[
            chunk_starts
        ]
        values <<= 64 - 8 * np.minimum(bytes_left, 8)
        return np.add.reduceat(
            mix_hash64(values + bytes_left * GOLDEN_RATIO_64),
            sizes_to_offsets(chunk_counts)[:-1],
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `size` words."""
        counts = np.maximum(self.counts - size + 1, 0)
        return list_parent_indices(counts), concat_ranges(self.offsets[:-1], counts)

    def excerpts(self, first_word: np.ndarray, size: np.ndarray | int) -> list[bytes]:
        """Return `size` words of text from each `first_word`, plus one trailing whitespace byte."""
        bounds = zip(
            self.starts[first_word].tolist(),
            (self.ends[first_word + size - 1] + 1).tolist(),
        )
        return [self.data[start:stop] for start, stop in bounds]


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for every complete shingle of `size` consecutive words."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix_hash64(combined)
