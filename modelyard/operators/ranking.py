"""Row numbering, order statistics and top-k selection without sorting a whole group in one task."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.joins import lookup_join
from modelyard.session import materialize

BLOCK_COLUMN = "_block"
HISTOGRAM_BITS = 12


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding partition id `_block` and per-partition counter `_place`.

    The result is materialized because Spark samples new range bounds on every evaluation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _global_offsets(block_stats_df: DataFrame) -> DataFrame:
    """Compute offset `_before` and `_total` on the driver; the input has one row per partition."""
    blocks = block_stats_df.toArrow().sort_by(BLOCK_COLUMN)
    sizes = np.asarray(blocks["_size"], np.int64)
    blocks = blocks.append_column("_before", [sizes.cumsum() - sizes])
    blocks = blocks.append_column("_total", [np.full_like(sizes, sizes.sum())])
    return block_stats_df.sparkSession.createDataFrame(blocks)


def number_rows_across_blocks(
    blocks_df: DataFrame,
    output_col: str,
    start: int,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Convert `_block` and `_place` to consecutive row numbers, shuffling only the block sizes."""
    block_stats_df = blocks_df.groupBy(*by, BLOCK_COLUMN).agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    if by:
        window = Window.partitionBy(*by)
        size = F.col("_size")
        offset = F.sum(size).over(window.orderBy(BLOCK_COLUMN)) - size
        offsets_df = block_stats_df.withColumns(
            {"_before": offset, "_total": F.sum(size).over(window)}
        )
        joined_df = lookup_join(
            blocks_df, materialize(offsets_df), [*by, BLOCK_COLUMN], ["_place"], "inner"
        )
    else:
        joined_df = blocks_df.join(
            F.broadcast(_global_offsets(block_stats_df)), BLOCK_COLUMN
        )
    passthrough_cols = [
        column for column in blocks_df.columns if column not in (BLOCK_COLUMN, "_place")
    ]
    row_number = (F.col("_before") + F.col("_place") - F.col("_first") + start).alias(
        output_col
    )
    return joined_df.select(
        *passthrough_cols,
        row_number,
        *([F.col("_total").alias(total)] if total else [])
    )


def add_sequential_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Number rows consecutively in each `by` group; `total` names an optional group size column."""
    return number_rows_across_blocks(
        sort_into_blocks(df, [*by, *order_by]), output_col, start, by, total
    )


def order_statistic(
    df: DataFrame, value: Column, rank_fn: Callable[[int], int]
) -> int | None:
    """Return the `rank_fn(n)`-th smallest of a column's n integers, or None if that rank is 0.

    Each pass builds a histogram of at most 4,097 bins and narrows the search to one bin,
    replacing a full sort with a few scans of the column.
    """
    values_df = df.select(value.alias("value"))
    candidates_df = values_df
    shift = 64 - HISTOGRAM_BITS
    rank = None
    while True:
        histogram = candidates_df.groupBy(F.shiftright("value", shift).alias("bar"))
        bins = sorted(
            histogram.agg(F.count("*"), F.min("value"), F.max("value")).collect()
        )
        if rank is None:
            rank = rank_fn(sum(count for _, count, _, _ in bins))
        if rank == 0:
            return None
        for _, count, low, high in bins:
            if rank <= count:
                break
            rank -= count
        if low == high or rank == count:
            return high
        candidates_df = values_df.filter(F.col("value").between(low, high))
        fits_histogram = count <= 1 << HISTOGRAM_BITS
        shift = (
            0 if fits_histogram else max((high - low).bit_length() - HISTOGRAM_BITS, 0)
        )


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `place`.

    For `k` up to 1,000, Spark limits each partition before the shuffle, so hot groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def mark_best(
    df: DataFrame, by: Sequence[str], loss: Column, tie_break_col: str
) -> DataFrame:
    """Set `is_best` on the row with the lowest loss in each group of a summary table.

    Losses are compared at nine decimals; ties go to the lowest `tie_break_col`; null is never best.
    """
    window = Window.partitionBy(*by).orderBy(
        F.round(loss, 9).asc_nulls_last(), tie_break_col
    )
    return df.withColumn(
        "is_best", (F.row_number().over(window) == 1) & loss.isNotNull()
    )
