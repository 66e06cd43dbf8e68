"""Deterministic per-key random draws for use in tasks, independent of partition and row order."""

from collections.abc import Sequence

import numpy as np

# The two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def uniform_draws(
    keys: np.ndarray, seed: Sequence[int], n_draws: int = 1
) -> np.ndarray:
    """Return `n_draws` rows of uniform samples from [0, 1), with one column per 64-bit key."""
    salts = np.random.SeedSequence(seed).generate_state(n_draws, np.uint64)[:, None]
    return (
        mix_hash64(np.asarray(keys, np.int64).view(np.uint64) + salts) >> 11
    ) * 2.0**-53
