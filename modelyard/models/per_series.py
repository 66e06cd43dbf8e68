"""Shared helpers for estimators that fit one model per series.

Each estimator takes rows with the timeline's keys, a `features` array, a `label` and a `fold`. The
model for a fold is trained on the labelled rows of the series' other folds and predicts that fold.
Rows to forecast have a null label and are in `FUTURE_FOLD`, so their model trains on all labels.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import dot, positions
from modelyard.functions.numeric import hash_bucket
from modelyard.operators.columns import schema_string
from modelyard.operators.joins import find_hot_keys, lookup_join
from modelyard.operators.tasks import map_cogroups, map_groups
from modelyard.operators.timeline import Timeline
from modelyard.session import materialize

FUTURE_FOLD = -1


def with_series_key(
    result: pa.Table | None, group: pa.Table, timeline: Timeline
) -> pa.Table | None:
    """Append any of the group's series key columns that are missing from `result`."""
    if result is None:
        return None
    for name in set(timeline.series) - set(result.column_names):
        result = result.append_column(name, pa.repeat(group[name][0], len(result)))
    return result


def map_series(
    df: DataFrame,
    timeline: Timeline,
    func: Callable[[pa.Table], pa.Table | None],
    schema: str,
    split_by: Sequence[str] = (),
    tasks_per_core: int = 1,
) -> DataFrame:
    """Apply `func` to each bounded series or `split_by` subgroup, adding the series key."""
    keys = [*timeline.series, *split_by]
    order = [(column, "ascending") for column in timeline.order if column in df.columns]

    def process_group(group: pa.Table) -> pa.Table | None:
        return with_series_key(
            func(group.sort_by(order) if order else group), group, timeline
        )

    schema = f"{schema_string(df, timeline.series)}, {schema}"
    return map_groups(df, keys, process_group, schema, tasks_per_core)


def slice_series(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Hash each series into task-sized buckets, adding their count `slices` and index `slice`."""
    if timeline.long and (hot_keys := find_hot_keys(df, timeline.series)) is not None:
        df = df.join(F.broadcast(hot_keys), list(timeline.series), "left").fillna(
            {"slices": 1}
        )
    else:
        df = df.withColumn("slices", F.lit(1))
    return df.withColumn("slice", hash_bucket(F.col("slices"), *timeline.order))


def split_by_length(
    df: DataFrame, timeline: Timeline
) -> tuple[DataFrame, DataFrame | None]:
    """Split into series that fit in one task and sliced longer series (None if there are none)."""
    if not timeline.long:
        return df, None
    sliced = slice_series(df, timeline)
    long_df = materialize(sliced.filter("slices > 1"))
    return sliced.filter("slices = 1").select(*df.columns), (
        None if long_df.isEmpty() else long_df
    )


def map_slices(
    sliced: DataFrame,
    models: DataFrame,
    timeline: Timeline,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func(rows, models)` to every slice of the series that have models."""
    series_cols = list(timeline.series)
    keys = [*series_cols, "slice"]
    if timeline.long:
        # Force a sort-merge join: stored models compress so well that Spark would broadcast them.
        replicas = models.join(
            sliced.select(*series_cols, "slices").distinct().hint("merge"), series_cols
        )
    else:
        replicas = models.dropna(subset=series_cols).withColumn("slices", F.lit(1))
    replicas = replicas.select(
        *models.columns, F.explode(positions(F.col("slices"))).alias("slice")
    )

    def process_slice(rows: pa.Table, fits: pa.Table) -> pa.Table:
        return with_series_key(func(rows, fits.drop_columns(keys)), rows, timeline)

    return map_cogroups(
        sliced,
        replicas,
        keys,
        process_slice,
        f"{schema_string(sliced, series_cols)}, {schema}",
    )


def linear_predictor(df: DataFrame, models: DataFrame, timeline: Timeline) -> DataFrame:
    """Join rows to their fold's stored models and add the linear predictor as `linear`."""
    joined = lookup_join(
        df, models, [*timeline.series, "fold"], timeline.order, "inner"
    )
    linear = dot(F.array_prepend("features", 1.0), F.col("coefficients"))
    return joined.withColumn("linear", linear).drop("coefficients")
