"""Negative binomial regression per series: log link, intercept, variance mu + alpha * mu^2.

Newton's method needs only sums over rows. A series that fits in one task is solved there, for all
folds and dispersions in one shuffle. Longer series share one Spark job per iteration.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.functions.arrays import dot
from modelyard.functions.matrices import to_matrix
from modelyard.models.per_series import (
    linear_predictor,
    map_series,
    map_slices,
    split_by_length,
)
from modelyard.operators.timeline import Timeline
from modelyard.session import materialize

MAX_STEPS = 100
# Maximum step size and convergence threshold, measured as the change in the linear predictor.
LONGEST_STEP, CONVERGED_STEP = 10.0, 1e-7
# Below this eigenvalue of the scaled Hessian, the optimum is not unique or lies at infinity.
FLATNESS_TOLERANCE = 1e-11

_VECTOR = pa.list_(pa.float64())
_STATE_SCHEMA = pa.schema(
    {
        "fold": pa.int32(),
        "alpha": pa.float64(),
        "origin": _VECTOR,
        "beta": _VECTOR,
        "step": _VECTOR,
        "sums": _VECTOR,
        "likelihood": pa.float64(),
        "status": pa.string(),
    }
)

log = logging.getLogger(__name__)


@dataclass
class _NewtonState:
    """Solver state for one fit. `beta` applies to the row (1, features) minus `origin`."""

    fold: int
    alpha: float
    origin: np.ndarray
    beta: np.ndarray
    step: np.ndarray
    sums: np.ndarray | None = None
    likelihood: float = -np.inf
    status: str = "running"

    def measure(
        self, design: np.ndarray, counts: np.ndarray, folds: np.ndarray
    ) -> None:
        """Sum the log-likelihood and its derivatives at `beta + step` over the training folds."""
        train_mask, alpha = folds != self.fold, self.alpha
        x = design[train_mask] - self.origin
        y = counts[train_mask]
        linear = np.clip(x @ np.add(self.beta, self.step), -300, 300)
        mu = np.exp(linear)
        likelihood = y @ linear - (y + 1 / alpha) @ np.log1p(alpha * mu)
        gradient = (y - mu) / (1 + alpha * mu) @ x
        hessian = (x.T * (mu * (1 + alpha * y) / (1 + alpha * mu) ** 2)) @ x
        sum_squares = np.square(x).sum(axis=0)
        self.sums = np.concatenate(
            [[likelihood, y.sum()], sum_squares, gradient, hessian.ravel()]
        )

    def advance(self) -> None:
        """Accept the evaluated step and compute the next, or halve it if the likelihood fell."""
        (likelihood, total), stats = self.sums[:2], self.sums[2:].reshape(
            -1, len(self.beta)
        )
        sum_squares = stats[0]
        gradient = stats[1]
        hessian = stats[2:]
        if likelihood < self.likelihood - 1e-9 * (1 + abs(self.likelihood)):
            self.step = np.divide(self.step, 2)
            return
        self.beta, self.likelihood = np.add(self.beta, self.step), likelihood
        scale = np.sqrt(np.maximum(np.diag(hessian), 1e-300))
        scaled_hessian = hessian / scale / scale[:, None]
        if (
            total == 0
            or not np.isfinite(stats).all()
            or np.linalg.eigvalsh(scaled_hessian)[0] < FLATNESS_TOLERANCE
        ):
            self.status = "unfittable"
            return
        step = np.linalg.solve(scaled_hessian, gradient / scale) / scale
        step_size = np.abs(step * np.sqrt(sum_squares / sum_squares[0])).max()
        self.step = step * LONGEST_STEP / max(step_size, LONGEST_STEP)
        if step_size < CONVERGED_STEP:
            self.beta, self.status = self.beta + step, "converged"


def _to_training_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    design = np.insert(to_matrix(rows["features"]), 0, 1.0, axis=1)
    return design, np.asarray(rows["label"], float), np.asarray(rows["fold"])


def _init_fits(rows: pa.Table, folds: Sequence[int]) -> list[_NewtonState]:
    """Initialize each fit at the mean count, centring the features for a well-scaled Hessian."""
    design, counts, _ = _to_training_arrays(rows)
    intercept = np.eye(design.shape[1])[0]
    origin = design.mean(axis=0) - intercept
    beta = intercept * np.log(counts.mean() + 0.01)
    param_grid = product(folds, rows["alphas"][0].as_py())
    return [_NewtonState(*params, origin, beta, 0 * beta) for params in param_grid]


def _to_table(fits: Sequence[_NewtonState]) -> pa.Table:
    return pa.Table.from_pylist([asdict(fit) for fit in fits], _STATE_SCHEMA)


def _compute_slice_stats(rows: pa.Table, states: pa.Table) -> pa.Table:
    arrays = _to_training_arrays(rows)
    fits = [_NewtonState(**state) for state in states.to_pylist()]
    for fit in fits:
        fit.measure(*arrays)
    return _to_table(fits)


def _update_fit_from_slices(states: pa.Table) -> pa.Table:
    fit = _NewtonState(**states.select(_STATE_SCHEMA.names).slice(0, 1).to_pylist()[0])
    fit.sums = to_matrix(states["sums"]).sum(axis=0)
    fit.advance()
    return _to_table([fit])


def fit_count_models(
    rows: DataFrame,
    timeline: Timeline,
    folds: Sequence[int],
    alphas: Sequence[float | Column],
) -> DataFrame:
    """Fit maximum-likelihood `coefficients`, intercept first, per series, `fold` and `alpha`.

    An alpha may be a column that is constant within each series. Fits without a unique finite
    optimum are dropped. Fits that do not converge within `MAX_STEPS` iterations are dropped with a
    warning. The result is materialized.
    """

    def fit_series(series: pa.Table) -> pa.Table:
        arrays = _to_training_arrays(series)
        fits = _init_fits(series, folds)
        for fit, _ in product(fits, range(MAX_STEPS)):
            if fit.status == "running":
                fit.measure(*arrays)
                fit.advance()
        return _to_table(fits)

    def init_states(sample: pa.Table) -> pa.Table:
        return _to_table(_init_fits(sample, folds))

    schema = from_arrow_schema(_STATE_SCHEMA).toDDL()
    labelled = rows.where(F.isnotnull("label")).select(
        *timeline.keys,
        "features",
        "label",
        "fold",
        F.array(*map(F.lit, alphas)).alias("alphas"),
    )
    short_series, long_series = split_by_length(labelled, timeline)
    finished = map_series(short_series, timeline, fit_series, schema)
    if long_series is not None:
        running = map_series(
            long_series.where("slice = 0"), timeline, init_states, schema
        )
        for _ in range(MAX_STEPS):
            sums = map_slices(
                long_series, running, timeline, _compute_slice_stats, schema
            )
            states = map_series(
                sums, timeline, _update_fit_from_slices, schema, ["fold", "alpha"]
            )
            states = materialize(states)
            running = states.where("status = 'running'")
            finished = finished.union(states.where("status != 'running'"))
            if running.isEmpty():
                break
        finished = finished.union(running)
    beta = F.col("beta")
    intercept = beta[0] - dot(beta, F.col("origin"))
    coefficients = F.array_prepend(F.slice(beta, 2, F.size(beta)), intercept).alias(
        "coefficients"
    )
    fits = materialize(
        finished.select(*timeline.series, "fold", "alpha", coefficients, "status")
    )
    running = fits.where("status = 'running'").drop("coefficients", "status")
    if unconverged := running.orderBy(*running.columns).take(20):
        log.warning(
            "fits that did not converge in %d steps include %s", MAX_STEPS, unconverged
        )
    return fits.where("status = 'converged'").drop("status")


def predict_counts(rows: DataFrame, models: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the model's `alpha` and `expected` count, dropping rows whose fold has no model."""
    scored = linear_predictor(rows, models, timeline)
    return scored.withColumn("expected", F.exp("linear")).drop("linear")
