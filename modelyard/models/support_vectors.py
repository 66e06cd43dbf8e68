"""Linear support vector regression with absolute loss, which MLlib lacks.

Minimises |w|^2 / 2 + cost * sum |label - w . (1, features)| with a barrier method: the absolute
loss is smoothed, Newton steps track the optimum, and the smoothing is reduced until the
suboptimality it can cause is negligible (Boyd and Vandenberghe 2004, chapter 11). Each step takes
one pass over the data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrays import dot
from modelyard.functions.matrices import to_matrix
from modelyard.operators.partial_sums import Examples

# Each pass evaluates these fractions of the proposed step, so line search needs no extra passes.
STEP_FRACTIONS = np.array([1, 0.5, 0.25, 0.1, 0.03, 0.005, 0])
SHRINK_FACTOR = 0.25
MAX_PASSES = 200


@dataclass(frozen=True)
class LinearRegressor:
    """A fitted linear model. `weights` starts with the intercept, or is empty if fit on no rows."""

    weights: tuple[float, ...]
    n_examples: int
    objective: float

    def predict(self, features: Column | str) -> Column:
        weights = F.lit(list(self.weights)).cast("array<double>")
        return dot(F.array_prepend(features, 1.0), weights)


def _loss_sums(batches: Iterator[pa.RecordBatch], trials: np.ndarray) -> np.ndarray:
    """Sum the loss and its derivatives for each (smoothing, weights) row of `trials`.

    The flattened result has one matrix per trial, as wide as the weights. Row 0 holds the smoothed
    and exact losses, rows 1 and 2 the negative gradients at the current and next smoothing, and
    the remaining rows the Hessian.
    """
    width = trials.shape[1] - 1
    sums = np.zeros((len(trials), 3 + width, width))
    for batch in batches:
        design = np.insert(to_matrix(batch["features"]), 0, 1.0, axis=1)
        for (smoothing, *weights), stats in zip(trials, sums):
            residuals = np.asarray(batch["label"]) - design @ weights
            smooth_abs = np.hypot(residuals, smoothing)
            next_smoothing = SHRINK_FACTOR * smoothing
            stats[0, 0] += (
                smooth_abs - smoothing * np.log(smoothing + smooth_abs)
            ).sum()
            stats[0, 1] += np.abs(residuals).sum()
            stats[1] += residuals / (smoothing + smooth_abs) @ design
            stats[2] += (
                residuals
                / (next_smoothing + np.hypot(residuals, next_smoothing))
                @ design
            )
            stats[3:] += (
                design.T * (smoothing / smooth_abs / (smoothing + smooth_abs))
            ) @ design
    return sums.ravel()


def fit_linear_svr(
    df: DataFrame, key: str, width: int, cost: float, tolerance: float = 1e-4
) -> LinearRegressor:
    """Regress `label` on `features`, to within a relative `tolerance` of the optimal objective."""
    examples = Examples.deal(df.select(key, "features", "label"), key, 2_000, 100_000)
    if not examples.count:
        return LinearRegressor((), 0, 0.0)
    weights = step = np.zeros(width + 1)
    smoothing = (
        examples.rows.agg(F.avg(F.abs(F.col("label").cast("double")))).first()[0] or 1.0
    )
    for _ in range(MAX_PASSES):
        trials = weights + np.outer(STEP_FRACTIONS, step)
        trial_stats = examples.total(
            _loss_sums, np.insert(trials, 0, smoothing, axis=1)
        )
        trial_stats = cost * trial_stats.reshape(len(trials), -1, width + 1)
        objectives = (
            trial_stats[:, 0, :2] + np.square(trials).sum(axis=1, keepdims=True) / 2
        )
        best_idx = objectives[:, 0].argmin()
        weights = trials[best_idx]
        objective = objectives[best_idx, 1]
        stats = trial_stats[best_idx]
        neg_gradients = stats[1:3] - weights
        step, next_step = np.linalg.solve(
            stats[3:] + np.eye(width + 1), neg_gradients.T
        ).T
        gap_bound = cost * examples.count * smoothing
        if step @ neg_gradients[0] < 0.3 * gap_bound:
            if gap_bound <= tolerance * objective or objective == 0:
                return LinearRegressor(
                    tuple(weights.tolist()), examples.count, float(objective)
                )
            smoothing = SHRINK_FACTOR * smoothing
            step = next_step
        elif not STEP_FRACTIONS[best_idx]:
            step = STEP_FRACTIONS[-2] * (trials[0] - weights)
    raise RuntimeError(f"the regressor did not converge in {MAX_PASSES} passes")
