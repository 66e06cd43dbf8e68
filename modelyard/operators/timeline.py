"""Time series operations: forward fill, lags, shifts, folds and sampling.

When every series fits in one task, these use window functions that share a single shuffle.
Otherwise, the same results are computed from sorted blocks that exchange only boundary values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from modelyard.functions.numeric import random_key
from modelyard.limits import GROUP_ROWS
from modelyard.operators.joins import lookup_join
from modelyard.operators.ranking import (
    BLOCK_COLUMN,
    sort_into_blocks,
    add_sequential_ids,
)
from modelyard.session import materialize


@dataclass(frozen=True)
class Timeline:
    """The partitioning and ordering columns that define a table's series.

    The `series` and `order` columns must be non-null and together form a unique key. `long` is
    true if any series exceeds the per-task row limit.
    """

    series: tuple[str, ...]
    order: tuple[str, ...]
    long: bool

    @classmethod
    def of(
        cls, df: DataFrame, series: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Build a timeline for `df`, reading only the series keys to detect oversized series."""
        sizes = df.groupBy(*series).count()
        oversized = sizes.filter(F.col("count") > GROUP_ROWS.get(df.sparkSession))
        return cls(tuple(series), tuple(order), not oversized.isEmpty())

    def within(self, *columns: str) -> "Timeline":
        """Return a timeline that is additionally partitioned by `columns`."""
        return replace(self, series=(*self.series, *columns))

    @property
    def keys(self) -> list[str]:
        return [*self.series, *self.order]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.series).orderBy(*self.order)


def _last_non_null(
    columns: Sequence[str], window: WindowSpec, until: int = 0
) -> dict[str, Column]:
    frame = window.rowsBetween(Window.unboundedPreceding, until)
    return {column: F.last(column, ignorenulls=True).over(frame) for column in columns}


def forward_fill(
    df: DataFrame, columns: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Fill nulls with the previous non-null value in the series; leading nulls remain."""
    if not timeline.long:
        return df.withColumns(_last_non_null(columns, timeline.window))
    keys = [*timeline.series, BLOCK_COLUMN]
    blocks = sort_into_blocks(df, timeline.keys)
    carry_cols = {column: f"_carried_{column}" for column in columns}
    last_values = blocks.groupBy(*keys).agg(
        *(
            F.max_by(c, F.when(F.isnotnull(c), F.col("_place"))).alias(carry_cols[c])
            for c in columns
        )
    )
    across_blocks = Window.partitionBy(*timeline.series).orderBy(BLOCK_COLUMN)
    carry_in = last_values.withColumns(
        _last_non_null(list(carry_cols.values()), across_blocks, until=-1)
    )
    filled = blocks.withColumns(
        _last_non_null(columns, timeline.within(BLOCK_COLUMN).window)
    )
    filled = lookup_join(filled, materialize(carry_in), keys, ["_place"])
    return filled.withColumns(
        {c: F.coalesce(c, carry_cols[c]) for c in columns}
    ).select(*df.columns)


def number_rows(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Set `row_no` to the one-based row number within each series and `n_rows` to its length."""
    df = df.drop("row_no", "n_rows")
    if timeline.long:
        return add_sequential_ids(
            df, timeline.order, "row_no", by=timeline.series, total="n_rows"
        )
    full_frame = timeline.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_no = F.row_number().over(timeline.window).cast("long")
    return df.withColumns({"row_no": row_no, "n_rows": F.count("*").over(full_frame)})


def lag_name(column: str, lag: int) -> str:
    return f"{column}_lag{lag}" if lag else column


def add_lag_features(
    df: DataFrame, columns: Sequence[str], lags: Sequence[int], timeline: Timeline
) -> DataFrame:
    """Add `<column>_lag<k>`, the value k rows earlier in the series, or null."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            lag_name(c, k): F.lag(c, k).over(window) for c in columns for k in lags if k
        }

    if not timeline.long or not any(lags):
        return df.withColumns(build_lag_columns(timeline.window))
    # Overlap each chunk with the end of the previous one, then drop the overlap after the window.
    chunk_size = max(GROUP_ROWS.get(df.sparkSession), *lags)
    primary_chunk, last_chunk = (
        F.floor((F.col("_row") + offset) / chunk_size) for offset in (0, max(lags))
    )
    return (
        add_sequential_ids(df, timeline.order, "_row", by=timeline.series)
        .withColumn("_chunk", F.explode(F.sequence(primary_chunk, last_chunk)))
        .withColumns(build_lag_columns(timeline.within("_chunk").window))
        .filter(F.col("_chunk") == primary_chunk)
        .drop("_row", "_chunk")
    )


def drop_warmup(df: DataFrame, num_rows: int, timeline: Timeline) -> DataFrame:
    """Drop the first `num_rows` rows of each series, whose lags are incomplete."""
    return (
        number_rows(df, timeline).filter(F.col("row_no") > num_rows).select(*df.columns)
    )


def per_series_setting(
    series_col: str, default: object, overrides: Mapping[object, object]
) -> Column:
    """Return each series' value from `overrides`, or `default`. Accepts literals or columns."""
    setting = F.lit(default)
    for name, value in overrides.items():
        setting = F.when(F.col(series_col) == name, value).otherwise(setting)
    return setting


def shift_predictions(
    df: DataFrame,
    column: str,
    delay: int,
    overrides: Mapping[object, int],
    timeline: Timeline,
) -> DataFrame:
    """Lag `column` by `delay` rows, leaving the first `delay` rows of each series unchanged.

    `overrides` maps values of the first series column to custom delays.
    """
    wrapped = df.withColumn("_boxed", F.struct(column))
    lagged = add_lag_features(
        wrapped, ["_boxed"], sorted({delay, *overrides.values()}), timeline
    )
    lagged_value = per_series_setting(
        timeline.series[0],
        F.col(lag_name("_boxed", delay)),
        {name: F.col(lag_name("_boxed", lag)) for name, lag in overrides.items()},
    )
    return lagged.withColumn(column, F.coalesce(lagged_value, "_boxed")[column]).select(
        *df.columns
    )


def contiguous_fold(num_folds: int) -> Column:
    """Return each row's zero-based contiguous fold index.

    The first n mod `num_folds` folds have one extra row. Requires the columns from `number_rows`.
    """
    base_size = F.floor(F.col("n_rows") / num_folds)
    remainder = F.col("n_rows") % num_folds
    row_index = F.col("row_no") - 1
    fold = F.when(row_index < remainder * (base_size + 1), row_index / (base_size + 1))
    return F.floor(fold.otherwise((row_index - remainder) / base_size)).cast("int")


def is_in_tail(fraction: Fraction) -> Column:
    """Return a predicate for rows after the first floor((1 - `fraction`) * n) of each series.

    Requires the columns from `number_rows`.
    """
    head_fraction = 1 - fraction
    return (
        F.col("row_no") * head_fraction.denominator
        > F.col("n_rows") * head_fraction.numerator
    )


def is_in_last_fraction(fraction: Fraction) -> Column:
    """Return a predicate for the last floor(`fraction` * n) rows of each series.

    Requires the columns from `number_rows`.
    """
    reverse_row_no = F.col("n_rows") - F.col("row_no") + 1
    return reverse_row_no * fraction.denominator <= F.col("n_rows") * fraction.numerator


def sample_exact(
    df: DataFrame, size: Column, timeline: Timeline, seed: int
) -> DataFrame:
    """Flag exactly `size` random rows of each series as `drawn`, or all rows if it has fewer.

    `n_drawn` is the actual sample size. Unsampled rows are retained with `drawn` set to false.
    """
    randomized = df.withColumn("_draw", random_key(seed, *timeline.keys))
    numbered = number_rows(
        randomized, replace(timeline, order=("_draw", *timeline.order))
    )
    n_drawn = F.least("n_rows", size).cast("int").alias("n_drawn")
    return numbered.select(
        *df.columns, n_drawn, (F.col("row_no") <= size).alias("drawn")
    )


def nearest_value_join(
    df: DataFrame, lookup: DataFrame, value_col: str, tie_breaker: str
) -> DataFrame:
    """Add the other columns of the nearest `lookup` row by `value_col`, or nulls if there is none.

    Both sides are unioned and sorted, so each row is compared only with the lookup rows
    immediately below and above it. Ties are resolved by the lowest `tie_breaker`.
    """
    payload = [
        tie_breaker,
        *(c for c in lookup.columns if c not in (value_col, tie_breaker)),
    ]
    entries = lookup.groupBy(value_col).agg(
        F.min(F.struct(*payload, value_col)).alias("_below")
    )
    combined = df.unionByName(entries, allowMissingColumns=True).withColumns(
        {
            "_line": F.lit(0),
            "_above": F.col("_below"),
            "_is_probe": F.isnull("_below"),
            "_mirrored": -F.col(value_col),
        }
    )
    combined = materialize(combined)
    ascending = Timeline.of(combined, ["_line"], [value_col, "_is_probe"])
    combined = forward_fill(combined, ["_below"], ascending)
    combined = forward_fill(
        combined, ["_above"], replace(ascending, order=("_mirrored", "_is_probe"))
    )
    candidates = F.transform(
        F.array_compact(F.array("_below", "_above")),
        lambda entry: F.struct(
            F.abs(entry[value_col] - F.col(value_col)).alias("gap"), entry.alias("row")
        ),
    )
    nearest = F.array_min(candidates)["row"]
    return combined.filter("_is_probe").select(
        *df.columns, *(nearest[c].alias(c) for c in payload)
    )
