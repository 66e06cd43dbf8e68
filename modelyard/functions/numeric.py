"""Scalar expressions for missing values, integer rounding, scaling and seeded randomness."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Guards against division by zero and log(0).
EPSILON = 1e-7

Rounding = Literal["truncate", "half_even"]


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Set values with magnitude below `tolerance` to 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clip(
    value: Column, low: float = float("-inf"), high: float = float("inf")
) -> Column:
    """Clamp a value to [`low`, `high`], preserving nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def to_count(value: Column, rounding: Rounding) -> Column:
    """Convert a prediction to a long. Negatives are preserved, and overflow returns null.

    Values are first rounded to nine decimals to remove summation error, so 4.9999999999 becomes 5.
    """
    rounded = F.rint(value * 1e9) / 1e9
    count = {"truncate": rounded, "half_even": F.rint(rounded)}[rounding]
    return count.try_cast("long")


def average_predictions(predictions: Sequence[Column]) -> Column:
    """Return the unweighted mean rounded to an integer, or null if any prediction is null."""
    return to_count(sum(predictions, F.lit(0.0)) / len(predictions), "half_even")


def stable_stddev(value: Column | str, sample: bool = False) -> Column:
    """Return an aggregate standard deviation that is exactly 0 when all values are equal."""
    std = F.stddev_samp(value) if sample else F.stddev_pop(value)
    return std * (F.min(value) < F.max(value)).cast("double")


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score, or 0 if any input is null or `std` is 0."""
    return F.coalesce(F.try_divide(value - mean, std), F.lit(0.0))


def destandardize(score: Column, mean: Column | float, std: Column | float) -> Column:
    """Convert a z-score back to the original scale."""
    return score * std + mean


def to_integer_dimension(estimate: Column) -> Column:
    """Round a dimension estimate to an integer of at least 1."""
    return clip(F.rint(estimate), low=1).try_cast("int")


def log_dimension(estimate: Column) -> Column:
    return F.log(to_integer_dimension(estimate))


def random_key(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit sort key that is stable across partitionings and task retries.

    The hash is bijective for a single 64-bit key, so distinct ids never collide.
    """
    return F.xxhash64(F.lit(seed), *keys)


def random_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic uniform sample from [0, 1) for each combination of keys."""
    return F.shiftrightunsigned(random_key(seed, *keys), 11) / float(1 << 53)


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket id from 0 to `n_buckets` - 1."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
