"""NumPy building blocks for work inside tasks: lookups, ragged arrays and bounded slices."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 over the golden ratio: an odd multiplier that spreads consecutive numbers evenly.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# What a row is taken to cost besides its text, so that slices of tiny texts stay small too.
_ROW_OVERHEAD = 512


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Where lists of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def list_parent_indices(sizes: Sequence[int]) -> np.ndarray:
    """For lists laid end to end, the list that each item belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def list_positions(sizes: Sequence[int]) -> np.ndarray:
    """For lists laid end to end, each item's place in its own list."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`size` consecutive numbers from each `start`, end to end."""
    return np.repeat(starts, sizes) + list_positions(sizes)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal values."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(values))


def search_sorted_keys(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each value's place among one or more sorted `keys`, and whether it is really there."""
    place = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return place, keys[place] == values


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; none for null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Each text as a string: empty for null, with U+FFFD in place of broken UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Consecutive slices of about `limit` bytes. A longer text ends its slice and is never cut."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), np.int64) + _ROW_OVERHEAD
    starts, _ = runs(sizes_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )
