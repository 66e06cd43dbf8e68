"""Ordinary least squares with an intercept, per series and fold."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import to_lists, to_matrix
from modelyard.models.per_series import map_series, slice_series
from modelyard.operators.timeline import Timeline
from modelyard.session import materialize

# Singular values of the unit-scaled features below this threshold are treated as zero.
RANK_TOLERANCE = 1e-11


def _reduce_by_qr(rows: pa.Table) -> pa.Table:
    """Reduce the equations to their compact R factor, which has the same solutions."""
    r_factor = np.linalg.qr(to_matrix(rows["equation"]), mode="r")
    return pa.table(
        {"fold": rows["fold"][: len(r_factor)], "equation": to_lists(r_factor)}
    )


def _solve(equations: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the coefficients for rows (1, features, label) and whether they are unique.

    Rank-deficient systems get the minimum-norm slopes.
    """
    n_cols = equations.shape[1]
    r_factor = np.linalg.qr(
        np.vstack([equations, np.zeros((n_cols, n_cols))]), mode="r"
    )
    # Eliminating the intercept column centres the remaining columns.
    centred = r_factor[1:-1, 1:-1]
    targets = r_factor[1:-1, -1]
    norms = np.maximum(np.linalg.norm(r_factor[:, 1:-1], axis=0), 1e-300)
    rank = np.linalg.matrix_rank(centred / norms, tol=RANK_TOLERANCE)
    u, singular_values, vt = np.linalg.svd(centred)
    slopes = (targets @ u[:, :rank] / singular_values[:rank]) @ vt[:rank]
    intercept = (r_factor[0, -1] - r_factor[0, 1:-1] @ slopes) / r_factor[0, 0]
    return np.append(intercept, slopes), bool(rank == len(slopes))


def fit_least_squares(
    rows: DataFrame, timeline: Timeline, folds: Sequence[int]
) -> DataFrame:
    """Return materialized `coefficients`, intercept first, and `is_unique` per series and fold.

    Long series are first reduced slice by slice, as in a tall-and-skinny QR decomposition.
    """

    def fit_series(series: pa.Table) -> pa.Table:
        equations = to_matrix(series["equation"])
        fold_ids = np.asarray(series["fold"])
        fits = {
            fold: _solve(equations[fold_ids != fold])
            for fold in folds
            if any(fold_ids != fold)
        }
        return pa.table(
            {
                "fold": pa.array(list(fits), pa.int32()),
                "coefficients": pa.array(
                    [coef for coef, _ in fits.values()], pa.list_(pa.float64())
                ),
                "is_unique": pa.array(
                    [is_unique for _, is_unique in fits.values()], pa.bool_()
                ),
            }
        )

    equation = F.array_append(
        F.array_prepend("features", 1.0), F.col("label").cast("double")
    )
    labelled = rows.filter(F.isnotnull("label"))
    equations = labelled.select(*timeline.keys, "fold", equation.alias("equation"))
    if timeline.long:
        sliced = slice_series(equations, timeline)
        schema = "fold int, equation array<double>"
        equations = map_series(
            sliced, timeline, _reduce_by_qr, schema, ["fold", "slice"]
        )
    schema = "fold int, coefficients array<double>, is_unique boolean"
    return materialize(map_series(equations, timeline, fit_series, schema))
