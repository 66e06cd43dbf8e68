"""Predictions, feature contributions and learning curves from the output of `fit_trees`.

Each slice of a series is paired with only that series' trees. Traversal is vectorised across rows
and trees, one level at a time, so no broadcast or refitting is needed.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.arrays import collect_dense_array
from modelyard.functions.matrices import flatten_lists, to_lists, to_matrix
from modelyard.models.ensembles import elected
from modelyard.models.per_series import map_slices, slice_series
from modelyard.operators.columns import schema_string
from modelyard.operators.timeline import Timeline

# Limits the number of (row, tree) pairs traversed per batch.
MAX_TRAVERSAL_CELLS = 1 << 16


class _Ensemble:
    """The trees of one series, stored as concatenated node arrays."""

    def __init__(self, trees: pa.Table, method: str):
        trees, self.method = trees.sort_by("tree"), method
        self.votes = np.asarray(trees["vote"])
        self.base = trees["base"][0].as_py() if method == "boosting" else 0.0
        sizes = np.asarray(pc.list_value_length(trees["nodes"]), np.int64)
        self.roots = sizes.cumsum() - sizes
        self.values = flatten_lists(trees["values"])
        split_features = pc.list_flatten(trees["positions"])
        is_split = np.asarray(split_features.is_valid())
        self.tested = np.asarray(split_features.fill_null(0))
        self.limits = np.asarray(pc.list_flatten(trees["thresholds"]).fill_null(np.inf))
        # With nodes in ascending order, a tree's k-th split has children at indices 2k - 1 and 2k.
        left_children = 2 * is_split.cumsum() - 1 + np.arange(len(sizes)).repeat(sizes)
        self.lefts = np.where(is_split, left_children, np.arange(len(is_split)))
        self.depth = int(flatten_lists(trees["nodes"]).max()).bit_length() - 1

    def batches(self, rows: pa.Table) -> list[pa.RecordBatch]:
        return rows.combine_chunks().to_batches(
            MAX_TRAVERSAL_CELLS // len(self.roots) + 1
        )

    def descend(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's node index in each tree, level by level. Rows at a leaf stay there."""
        yield (nodes := np.tile(self.roots, (len(features), 1)))
        row_offsets = np.arange(0, features.size, features.shape[1])[:, None]
        for _ in range(self.depth):
            goes_right = features.take(
                row_offsets + self.tested.take(nodes)
            ) > self.limits.take(nodes)
            yield (nodes := self.lefts.take(nodes) + goes_right)

    def leaf_values(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's prediction for each row, with shape (rows, trees)."""
        *_, leaves = self.descend(features)
        return self.values.take(leaves)

    def weights(self, values: np.ndarray) -> np.ndarray:
        """Return each leaf value's weight in an ensemble of the first `values.shape[1]` trees.

        AdaBoost's weighted median selects a single tree's prediction, which gets all the weight.
        """
        votes = self.votes[: values.shape[1]]
        if self.method != "adaboost":
            tree_weights = votes if self.method == "boosting" else votes / votes.sum()
            return np.broadcast_to(tree_weights, values.shape)
        order = values.argsort(axis=1, kind="stable")
        cumulative_votes = votes.take(order).cumsum(axis=1)
        median_idx = (cumulative_votes < cumulative_votes[:, -1:] / 2).sum(
            axis=1, keepdims=True
        )
        return np.arange(len(votes)) == np.take_along_axis(order, median_idx, axis=1)


def _compute_tree_votes(
    method: str, order: Sequence[str], rows: pa.Table, trees: pa.Table
) -> pa.Table:
    ensemble = _Ensemble(trees, method)
    predictions = []
    for batch in ensemble.batches(rows):
        values = ensemble.leaf_values(to_matrix(batch["features"]))
        values[:, 0] += ensemble.base
        # Sum the trees sequentially to match the training run bit for bit.
        predictions.append(
            values if method == "adaboost" else values.cumsum(axis=1)[:, -1:].copy()
        )
    votes = ensemble.votes
    votes = {"adaboost": votes, "boosting": [1.0], "forest": [votes.sum()]}[method]
    result = rows.select(order).append_column(
        "answers", to_lists(np.vstack(predictions))
    )
    return result.append_column("votes", to_lists(np.tile(votes, (len(rows), 1))))


def predict_with_trees(
    rows: DataFrame, trees: DataFrame, timeline: Timeline, method: str
) -> DataFrame:
    """Return the timeline keys and `prediction` from `features` for rows whose series has trees."""
    sliced = slice_series(rows.select(*timeline.keys, "features"), timeline)
    schema = f"{schema_string(rows, timeline.order)}, answers array<double>, votes array<double>"
    predict_slice = partial(_compute_tree_votes, method, timeline.order)
    votes_df = map_slices(
        sliced, trees.drop("n_rows", "gains"), timeline, predict_slice, schema
    )
    prediction = elected(method, F.col("answers"), F.col("votes")).alias("prediction")
    return votes_df.groupBy(*timeline.keys).agg(prediction)


def _compute_contributions(
    method: str, order: Sequence[str], rows: pa.Table, trees: pa.Table
) -> pa.Table:
    ensemble, results = _Ensemble(trees, method), []
    for batch in ensemble.batches(rows):
        features = to_matrix(batch["features"])
        path = list(ensemble.descend(features))
        weights = ensemble.weights(ensemble.values.take(path[-1]))
        sums = np.zeros(features.size)
        row_offsets = np.arange(0, features.size, features.shape[1])[:, None]
        for parents, children in pairwise(path):
            delta = weights * (
                ensemble.values.take(children) - ensemble.values.take(parents)
            )
            feature_idx = row_offsets + ensemble.tested.take(parents)
            sums += np.bincount(feature_idx.ravel(), delta.ravel(), len(sums))
        baseline = ensemble.base + (weights * ensemble.values.take(path[0])).sum(axis=1)
        output = batch.select(order).append_column("baseline", pa.array(baseline))
        results.append(
            output.append_column(
                "contributions", to_lists(sums.reshape(features.shape))
            )
        )
    return pa.Table.from_batches(results)


def feature_contributions(
    rows: DataFrame, trees: DataFrame, timeline: Timeline, method: str
) -> DataFrame:
    """Decompose each row's prediction into a `baseline` plus per-feature `contributions`.

    Starting from a tree's root value, each split on the decision path changes the node value,
    and that change is attributed to the split feature.
    """
    sliced = slice_series(rows.select(*timeline.keys, "features"), timeline)
    schema = f"{schema_string(rows, timeline.order)}, baseline double, contributions array<double>"
    explain_slice = partial(_compute_contributions, method, timeline.order)
    return map_slices(
        sliced, trees.drop("n_rows", "gains"), timeline, explain_slice, schema
    )


def _compute_staged_errors(
    method: str, step: int, rows: pa.Table, trees: pa.Table
) -> pa.Table:
    ensemble = _Ensemble(trees, method)
    sizes = [*range(step, len(trees), step), len(trees)]
    folds, counts = np.unique(rows["fold"], return_counts=True)
    error_sums = np.zeros((len(sizes), len(folds)))
    for batch in ensemble.batches(rows):
        values = ensemble.leaf_values(to_matrix(batch["features"]))
        target = np.asarray(batch["label"]) - ensemble.base
        fold = folds.searchsorted(batch["fold"])
        # Boosting weights do not depend on the ensemble size, so apply them once.
        boosted = ensemble.weights(values) * values if method == "boosting" else None
        for fold_errors, size in zip(error_sums, sizes):
            prefix = values[:, :size]
            weighted = (
                ensemble.weights(prefix) * prefix
                if boosted is None
                else boosted[:, :size]
            )
            fold_errors += np.bincount(
                fold, np.abs(weighted.sum(axis=1) - target), len(folds)
            )
    n_trees = np.repeat(sizes, len(folds))
    fold = np.tile(folds, len(sizes))
    n_rows = np.tile(counts, len(sizes))
    return pa.table(
        {
            "n_trees": n_trees,
            "fold": fold,
            "n_rows": n_rows,
            "missed": error_sums.ravel(),
        }
    )


def learning_curves(
    rows: DataFrame, trees: DataFrame, timeline: Timeline, method: str, step: int
) -> DataFrame:
    """Return the `mae` of the first `n_trees` over `n_rows` labelled rows, per series and `fold`.

    Ensemble sizes increase by `step` and end with all of the series' trees. One traversal covers
    every size, and each slice returns only partial sums.
    """
    if step < 1:
        raise ValueError("a step adds at least one tree")
    labelled = rows.select(*timeline.keys, "features", "label", "fold").dropna(
        subset="label"
    )
    sliced = slice_series(labelled, timeline)
    evaluate_slice = partial(_compute_staged_errors, method, step)
    schema = "n_trees int, fold int, n_rows long, missed double"
    sums = map_slices(
        sliced, trees.drop("n_rows", "gains"), timeline, evaluate_slice, schema
    )
    return sums.groupBy(*timeline.series, "fold", "n_trees").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("missed") / F.sum("n_rows")).alias("mae"),
    )


def feature_importance(
    trees: DataFrame, series_cols: Sequence[str], width: int
) -> DataFrame:
    """Return the fraction of total split gain per series and feature `position` below `width`.

    A series' importances sum to 1, or are all 0 if its trees have no splits.
    """
    splits = trees.select(*series_cols, F.inline(F.arrays_zip("positions", "gains")))
    gains = splits.groupBy(*series_cols, F.zeroifnull("positions").alias("position"))
    gains = gains.agg(F.sum("gains").alias("gain")).groupBy(*series_cols)
    gains = gains.agg(collect_dense_array("position", "gain", width).alias("gains"))
    totals = gains.select(*series_cols, F.posexplode("gains").alias("position", "gain"))
    importance = F.try_divide(
        "gain", F.sum("gain").over(Window.partitionBy(*series_cols))
    )
    return totals.select(
        *series_cols, "position", F.zeroifnull(importance).alias("importance")
    )
