"""Enhanced suffix arrays and tandem repeat detection in NumPy.

Branching squares are detected with the test of Stoye and Gusfield (2002), applied to the LCP
intervals of Abouelhoda, Kurtz and Ohlebusch (2004). Every step is vectorized and no tree is built.

The input text must be an integer array whose first and last symbols are unique sentinels. To search
several sequences at once, give them disjoint alphabets and join them with unique separators.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from modelyard.llm.kernels import (
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    runs,
)

# Maximum number of symbols or suffixes per vectorized step, in addition to one per active query.
STEP_CELLS = 1 << 20


def common_extension_length(
    text: np.ndarray, one: np.ndarray, other: np.ndarray, direction: int
) -> np.ndarray:
    """Return the match length in `direction` for each pair of distinct positions."""
    lengths, width = np.zeros(len(one), np.int64), 1
    active = np.flatnonzero(text[one] == text[other])
    compared = lengths[active] = 1
    while len(active):
        offsets = direction * np.arange(compared, compared + width)
        left, right = (
            text.take(pos[active, None] + offsets, mode="clip") for pos in (one, other)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active, compared = active[~has_mismatch], compared + width
        width = min(compared, STEP_CELLS // (len(active) + 1) + 1)
    return lengths


def find_previous_smaller(
    values: np.ndarray, positions: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the last index before each position whose value is below its limit. One must exist."""
    if not len(positions):
        return positions
    result = positions - 1
    pending = np.flatnonzero(values[result] >= limits)
    pair_mins = np.minimum(values[:-1:2], values[1::2])
    right_idx = (
        2 * find_previous_smaller(pair_mins, positions[pending] >> 1, limits[pending])
        + 1
    )
    result[pending] = right_idx - (values[right_idx] >= limits[pending])
    return result


@dataclass(frozen=True)
class SuffixArray:
    """A text's suffix array (`suffixes`), inverse suffix array (`ranks`) and LCP array (`lcp`).

    `lcp[k]` is the length of the longest common prefix of the k-th suffix and its predecessor. The
    array has one more entry than there are suffixes, and is 0 at both ends.
    """

    text: np.ndarray
    suffixes: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> "SuffixArray":
        """Build the suffix array by prefix doubling, re-sorting only the suffixes still tied."""
        size = len(text)
        suffixes = np.arange(size)
        ranks = np.empty(size, np.int64)
        tied = np.arange(size)
        keys, prefix_len = text, 1
        while len(tied):
            order = np.argsort(keys)
            suffixes[tied] = members = suffixes[tied][order]
            starts, sizes = runs(keys[order])
            ranks[members] = tied[starts].repeat(sizes)
            tied = tied[(sizes > 1).repeat(sizes)]
            members = suffixes[tied]
            keys = ranks[members] * size + ranks[members + prefix_len]
            prefix_len = 2 * prefix_len

        # If a suffix and its predecessor are preceded by the same symbol, their LCP is one less
        # than that of the preceding pair. The remaining (irreducible) LCPs sum to at most n log n.
        positions = np.arange(size)
        previous = suffixes[ranks - 1]
        irreducible = np.flatnonzero(
            (np.roll(text, 1) != text[previous - 1]) & (ranks > 0)
        )
        ends = positions.copy()
        ends[irreducible] += common_extension_length(
            text, irreducible, previous[irreducible], 1
        )
        permuted_lcp = np.maximum.accumulate(ends) - positions
        return cls(
            text,
            suffixes,
            ranks,
            np.concatenate([[0], permuted_lcp[suffixes[1:]], [0]]),
        )

    def branching_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the end and period of every square whose period breaks at the next symbol.

        The suffixes starting at its two halves have an LCP of exactly one period, so they lie in
        different children of an LCP interval of that depth. Each interval is split one child at a
        time, and only the smaller side probes the other for a match: n log n tests in total.
        """
        lcp, last = self.lcp, len(self.lcp) - 1
        middle = np.flatnonzero(lcp)
        depth = lcp[middle]
        left = find_previous_smaller(lcp, middle, depth + 1)
        right = last - find_previous_smaller(lcp[::-1], last - middle, depth)
        left_is_smaller = middle - left <= right - middle
        starts, sizes = np.where(
            left_is_smaller, [left, middle - left], [middle, right - middle]
        )
        low, high = np.where(left_is_smaller, [middle, right], [left, middle])

        ends, periods = [middle[:0]], [middle[:0]]
        batch_starts = runs(sizes_to_offsets(sizes)[:-1] // STEP_CELLS)[0]
        for begin, end in pairwise([*batch_starts.tolist(), len(sizes)]):
            interval = begin + list_parent_indices(sizes[begin:end])
            positions = self.suffixes[
                concat_ranges(starts[begin:end], sizes[begin:end])
            ]
            period = depth[interval]
            rank_start = low[interval]
            rank_stop = high[interval]
            for direction, periods_to_end in ((1, 2), (-1, 1)):
                rank = self.ranks.take(positions + direction * period, mode="clip")
                matches = np.flatnonzero((rank_start <= rank) & (rank < rank_stop))
                ends.append(positions[matches] + periods_to_end * period[matches])
                periods.append(period[matches])
        return np.concatenate(ends), np.concatenate(periods)

    def maximal_runs(self) -> np.ndarray:
        """Return all runs of at least two periods as 3 rows: start, length and smallest period.

        Each run ends in a branching square, which is rotated left for as long as it stays a square.
        Longer squares that share its end and lie within the run are redundant and are dropped.
        """
        ends, periods = self.branching_squares()
        order = np.lexsort((periods, ends))
        ends = ends[order]
        periods = periods[order]
        results = [np.zeros((3, 0), np.int64)]
        while len(ends):
            shortest, sizes = runs(ends)
            end, period = ends[shortest], periods[shortest]
            rotations = common_extension_length(
                self.text, end - 2 * period - 1, end - period - 1, -1
            )
            length = 2 * period + rotations
            results.append([end - length, length, period])
            exceeds_run = 2 * periods > length.repeat(sizes)
            ends = ends[exceeds_run]
            periods = periods[exceeds_run]
        return np.concatenate(results, axis=1)
