"""Grouped summary statistics, z-scores and mean vectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import stable_stddev, snap_to_zero, z_score
from modelyard.operators.joins import lookup_join
from modelyard.operators.ranking import add_sequential_ids
from modelyard.operators.timeline import Timeline

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
ROUNDING_TOLERANCE = 1e-9


def _ranked_quantile(share: float) -> Column:
    """Aggregate `value` to an interpolated quantile, using zero-based `_rank` and count `_n`."""
    target_rank = (F.col("_n") - 1) * share
    lower = F.max(F.when(F.col("_rank") == F.floor(target_rank), F.col("value")))
    upper = F.max(F.when(F.col("_rank") == F.ceil(target_rank), F.col("value")))
    return lower + (upper - lower) * ((F.count("value") - 1) * share % 1)


def describe_by(df: DataFrame, columns: Sequence[str], timeline: Timeline) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per series and `variable`.

    Long series use distributed ranking because `percentile` holds a group's values in memory.
    """
    keys = [*timeline.series, "variable"]
    values = df.unpivot(timeline.keys, list(columns), "variable", "value")
    values = values.withColumn("value", F.col("value").cast("double"))
    if timeline.long:
        values = values.withColumn("_missing", F.isnull("value"))
        order_cols = ["value", *timeline.order]
        group_cols = [*keys, "_missing"]
        values = add_sequential_ids(
            values, order_cols, "_rank", start=0, by=group_cols, total="_n"
        )
        quartiles = F.array(*map(_ranked_quantile, QUARTILES.values()))
    else:
        quartiles = F.percentile("value", list(QUARTILES.values()))
    return values.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        stable_stddev("value", sample=True).alias("std"),
        F.min("value").alias("minimum"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("maximum"),
    )


def approx_quartiles(df: DataFrame, by: Sequence[str], rank_error: float) -> DataFrame:
    """Compute count, min, max and approximate quartiles of `value` per group.

    `rank_error` bounds the relative rank error of each quartile.
    """
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    return df.groupBy(*by).agg(
        F.count("value").alias("n"),
        F.min("value").alias("minimum"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("maximum"),
    )


def column_moments(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Return a column's mean and population stddev; both are None if it has no values."""
    return tuple(df.agg(F.avg(column), stable_stddev(column)).first())


def _collect_vector(column: str) -> Column:
    """Aggregate the values of `column` into a vector ordered by `position`."""
    return F.sort_array(F.collect_list(F.struct("position", column)))[column].alias(
        column
    )


def fit_scaler(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute column `means` and population standard `deviations` per group, ignoring nulls."""
    values = df.select(*by, F.posexplode(F.array(*columns)).alias("position", "value"))
    moments = values.groupBy(*by, "position").agg(
        F.avg("value").alias("means"), stable_stddev("value").alias("deviations")
    )
    return moments.groupBy(*by).agg(
        _collect_vector("means"), _collect_vector("deviations")
    )


def standardize(
    df: DataFrame, scaler: DataFrame, columns: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Add the columns' z-scores as `features`, using a stored `fit_scaler` table.

    Missing values, constant columns and series without statistics map to 0.
    """

    def scale_value(value: Column, index: Column) -> Column:
        z = z_score(value, F.get("means", index), F.get("deviations", index))
        return snap_to_zero(z, ROUNDING_TOLERANCE)

    joined = lookup_join(df, scaler, timeline.series, timeline.order)
    return joined.select(
        *df.columns, F.transform(F.array(*columns), scale_value).alias("features")
    )


def mean_by_position(
    df: DataFrame, vector_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Average vectors element-wise, returning `n` and `mean` for each group and `position`."""
    values = df.select(*by, F.posexplode(vector_col).alias("position", "value"))
    return values.groupBy(*by, "position").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean")
    )


def mean_vector(df: DataFrame, vector_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the count `n` and element-wise `mean` of equal-length vectors per group."""
    means = mean_by_position(df, vector_col, by)
    return means.groupBy(*by).agg(F.max("n").alias("n"), _collect_vector("mean"))


def center_vectors(
    df: DataFrame, means: DataFrame, vector_col: str, by: Sequence[str], key: str
) -> DataFrame:
    """Add `centered`, each row's vector minus its group's mean from a stored table."""
    joined = lookup_join(df, means.select(*by, "mean"), by, [key])
    centered = F.zip_with(
        vector_col,
        "mean",
        lambda value, mean: snap_to_zero(value - mean, ROUNDING_TOLERANCE),
    )
    return joined.select(*df.columns, centered.alias("centered"))
