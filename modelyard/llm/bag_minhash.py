"""BagMinHash signatures (Ertl, 2018) and exact similarity for bags of word shingles.

An element of weight w has w unit-rate Poisson processes, one per weight level. Each arrival is
assigned to a random signature component, which keeps its minimum arrival time. Two bags share
exactly the processes of their multiset intersection, so a component matches with probability
equal to their weighted Jaccard similarity.

Processes are organised in a hierarchy of level ranges. The first arrival is sampled once for the
whole range, and the range is split only if that arrival is early enough to affect the signature.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from modelyard.functions.draws import mix_hash64
from modelyard.llm.kernels import (
    GOLDEN_RATIO_64,
    list_parent_indices,
    list_positions,
    runs,
)
from modelyard.llm.words import Words, shingle_hashes

# Number of shingles per matrix multiplication when computing exact similarity.
_PRODUCT_COLUMNS = 4096


def _exponential_draws(seeds: np.ndarray) -> np.ndarray:
    """Return a standard exponential sample for each seed."""
    return -np.log(((seeds >> 11).view(np.int64) + 0.5) * 2.0**-53)


def _range_seed(elements: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    # Each range in the hierarchy has a unique midpoint, so low + high identifies it.
    return mix_hash64(elements + (low + high).view(np.uint64) * GOLDEN_RATIO_64)


def _find_active_levels(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, seed and first arrival time of each active unit process.

    A process is active if its first arrival falls within its time horizon.
    """
    # The roots of the hierarchy are the level ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on.
    n_roots = np.frexp(weights - 1)[1] + 1
    element_idx = list_parent_indices(n_roots)
    high = 1 << list_positions(n_roots)
    low = high >> 1
    seed = _range_seed(elements[element_idx], low, high)
    time = _exponential_draws(seed) / (high - low)
    active_levels = []
    while len(element_idx):
        is_active = (time <= horizons[element_idx]) & (low < weights[element_idx])
        is_leaf = high - low == 1
        leaf_idx = np.flatnonzero(is_active & is_leaf)
        split_idx = np.flatnonzero(is_active & ~is_leaf)
        active_levels.append((element_idx[leaf_idx], seed[leaf_idx], time[leaf_idx]))

        # One child inherits the parent's first arrival; the other samples a new one after it.
        lower_inherits = seed[split_idx] & 1 == 1
        inherits = np.concatenate([lower_inherits, ~lower_inherits])
        mid = (low[split_idx] + high[split_idx]) >> 1
        element_idx = np.tile(element_idx[split_idx], 2)
        time = np.tile(time[split_idx], 2)
        low = np.concatenate([low[split_idx], mid])
        high = np.concatenate([mid, high[split_idx]])
        seed = _range_seed(elements[element_idx], low, high)
        time = np.where(inherits, time, time + _exponential_draws(seed) / (high - low))
    return tuple(np.concatenate(arrays) for arrays in zip(*active_levels))


def _update_minima(
    minima: np.ndarray,
    bag: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Update `minima` in place by simulating unit processes up to each bag's time horizon.

    Arrivals are sampled in blocks that double in size on each iteration.
    """
    n_components, block_size = minima.shape[1], 1
    while len(bag):
        hashes = mix_hash64(
            seed[:, None]
            + np.arange(block_size, 2 * block_size, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        times = np.cumsum(np.column_stack([time, _exponential_draws(hashes)]), axis=1)
        components = ((hashes & 0xFFFFFF) * n_components >> 24).view(np.int64)
        flat_idx = bag[:, None] * n_components + components
        np.minimum.at(minima.reshape(-1), flat_idx.ravel(), times[:, :-1].ravel())
        active = np.flatnonzero(times[:, -1] <= horizons[bag])
        bag = bag[active]
        seed = seed[active]
        time = times[active, -1]
        block_size = 2 * block_size


@dataclass(frozen=True)
class Bags:
    """A batch of `count` non-empty multisets in sparse coordinate format.

    Each entry has a `bag` index, a 64-bit `element` and an integer `weight`.
    """

    count: int
    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[bytes], shingle_size: int) -> "Bags":
        """Build a bag of `shingle_size`-word shingles per text. A shorter text is one shingle."""
        words = Words.of(texts)
        hashes = words.hashes()
        bag, window_starts = words.windows(shingle_size)
        short_idx = np.flatnonzero(words.counts < shingle_size)
        short_hashes = np.zeros(len(short_idx), np.uint64)
        for i in range(shingle_size - 1):
            mask = words.counts[short_idx] > i
            short_hashes[mask] = (
                short_hashes[mask] * GOLDEN_RATIO_64
                + hashes[words.offsets[short_idx[mask]] + i]
            )
        bag = np.concatenate([bag, short_idx])
        shingles = np.concatenate(
            [
                shingle_hashes(hashes, shingle_size)[window_starts],
                mix_hash64(short_hashes),
            ]
        )
        order = np.argsort(shingles + bag.view(np.uint64))
        run_starts, weights = runs((shingles + bag.view(np.uint64))[order])
        return cls(
            len(texts), bag[order[run_starts]], shingles[order[run_starts]], weights
        )

    def totals(self) -> np.ndarray:
        return np.bincount(self.bag, self.weight, self.count)

    def signatures(self, n_components: int) -> np.ndarray:
        """Return one signature row of `n_components` 64-bit values per bag."""
        minima = np.full((self.count, n_components), np.inf)
        # This horizon fills all components for nearly every bag; the rest retry with it doubled.
        horizons = n_components * (math.log(n_components) + 2.5) / self.totals()
        bag = self.bag
        element = self.element
        weight = self.weight
        while len(bag):
            element_idx, seed, time = _find_active_levels(
                element, weight, horizons[bag]
            )
            _update_minima(minima, bag[element_idx], seed, time, horizons)
            retry = np.flatnonzero((minima.max(axis=1) > horizons)[bag])
            bag = bag[retry]
            element = element[retry]
            weight = weight[retry]
            horizons = 2 * horizons
        return mix_hash64(minima.view(np.uint64))

    def similarities(self) -> np.ndarray:
        """Return the exact pairwise weighted Jaccard similarity matrix."""
        # Numbering each element's occurrences reduces multiset intersection to set intersection.
        bag = self.bag.repeat(self.weight)
        occurrences = self.element.repeat(self.weight) + list_positions(
            self.weight
        ).view(np.uint64)
        order = np.argsort(occurrences)
        _, doc_freq = runs(occurrences[order])
        bag = bag[order][(doc_freq > 1).repeat(doc_freq)]
        column_idx = list_parent_indices(doc_freq[doc_freq > 1])
        intersection = np.zeros((self.count, self.count))
        n_columns = np.count_nonzero(doc_freq > 1)
        for start in range(0, n_columns, _PRODUCT_COLUMNS):
            block = slice(
                *np.searchsorted(column_idx, [start, start + _PRODUCT_COLUMNS])
            )
            incidence = np.zeros(
                (self.count, min(_PRODUCT_COLUMNS, n_columns - start)), np.float32
            )
            incidence[bag[block], column_idx[block] - start] = 1
            intersection += incidence @ incidence.T
        totals = self.totals()
        np.fill_diagonal(intersection, totals)
        return intersection / (totals[:, None] + totals - intersection)
