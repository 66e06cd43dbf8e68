"""Exact-size validation splits, expressed as predicates to avoid shuffling the table."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import random_key
from modelyard.operators.ranking import order_statistic


def _is_among_smallest(
    df: DataFrame, value: Column, count_fn: Callable[[int], int]
) -> Column:
    threshold = order_statistic(df, value, count_fn)
    return F.lit(False) if threshold is None else value <= threshold


def random_holdout(
    df: DataFrame, key: str, fraction: Fraction, seed: int, max_rows: int | None = None
) -> Column:
    """Return a predicate selecting exactly floor(`fraction` * n) random rows, up to `max_rows`.

    `key` must be a unique 64-bit id. The sample depends only on the ids and the seed.
    """

    def get_holdout_size(n: int) -> int:
        return min(int(n * fraction), n if max_rows is None else max_rows)

    return _is_among_smallest(
        df, random_key(seed, F.col(key).cast("long")), get_holdout_size
    )


def tail_holdout(df: DataFrame, key: str, fraction: Fraction) -> Column:
    """Return a predicate selecting the rows after the first floor((1 - `fraction`) * n).

    Rows are ordered by `key`, which must be a unique 64-bit id.
    """
    return ~_is_among_smallest(
        df, F.col(key).cast("long"), lambda n: int(n * (1 - fraction))
    )
