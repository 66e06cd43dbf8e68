"""Truncated principal component analysis for high-dimensional vectors.

MLlib's PCA collects and decomposes the full covariance matrix, 134 MB for 64x64 images. A block
Krylov method (Musco and Musco 2015) needs only that matrix's product with a thin block, which takes
one pass over the rows. It is iterated here until the components converge to machine precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.matrices import (
    slice_batches,
    rowwise_product,
    to_lists,
    to_matrix,
)
from modelyard.operators.columns import create_small_table
from modelyard.operators.partial_sums import Examples

BASIS_SCHEMA = (
    "component int, singular_value double, variance_share double, loading array<double>"
)

# Tolerances for treating singular values and residuals as zero, relative to the top component.
NEGLIGIBLE_STRENGTH = 1e-6
NEGLIGIBLE_RESIDUAL = 1e-13
SLICE_ROWS = 1024

# Oversampling: tracking extra directions makes the top k converge in fewer passes.
SPARE_DIRECTIONS = 64


@dataclass(frozen=True)
class Basis:
    """A mean vector and orthonormal `directions`, stored as rows by descending singular value."""

    mean: np.ndarray
    directions: np.ndarray
    singular_values: np.ndarray
    variance_shares: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a table with the mean as component 0 and the directions numbered from 1."""
        rows = enumerate(
            zip(self.singular_values, self.variance_shares, self.directions), 1
        )
        return create_small_table(
            spark,
            [(0, None, None, self.mean), *((n, *row) for n, row in rows)],
            BASIS_SCHEMA,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Basis":
        rows = table.toArrow().sort_by("component")
        vectors = to_matrix(rows["loading"])
        components = rows.slice(1)
        stats = (
            np.asarray(components[c]) for c in ("singular_value", "variance_share")
        )
        return cls(vectors[0], vectors[1:], *stats)

    def project(self, vectors: Column | str) -> Column:
        """Centre the vectors and project them onto the principal components."""

        @F.arrow_udf("array<double>")
        def coordinates(rows: pa.Array) -> pa.Array:
            return to_lists(
                rowwise_product(to_matrix(rows) - self.mean, self.directions.T)
            )

        return coordinates(vectors)

    def reconstruct(self, coordinates: Column | str) -> Column:
        """Reconstruct vectors from their principal component coordinates."""

        @F.arrow_udf("array<double>")
        def vectors(rows: pa.Array) -> pa.Array:
            return to_lists(
                rowwise_product(to_matrix(rows), self.directions) + self.mean
            )

        return vectors(coordinates)


def _count_and_sum(batches: Iterator[pa.RecordBatch], totals: np.ndarray) -> np.ndarray:
    for rows in slice_batches(batches, SLICE_ROWS):
        totals = totals + np.append(len(rows), to_matrix(rows["vector"]).sum(axis=0))
    return totals


def _scatter_product(
    batches: Iterator[pa.RecordBatch], mean_and_block: np.ndarray
) -> np.ndarray:
    """Return each feature's centred sum of squares, then the block times the scatter matrix."""
    mean = mean_and_block[0]
    block = mean_and_block[1:]
    totals = np.zeros_like(mean_and_block)
    for rows in slice_batches(batches, SLICE_ROWS):
        centred = to_matrix(rows["vector"]) - mean
        totals[0] += np.square(centred).sum(axis=0)
        totals[1:] += (block @ centred.T) @ centred
    return totals.ravel()


def _orthonormalize_candidates(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize the candidates against `basis`, dropping linearly dependent directions.

    Runs two passes for numerical accuracy.
    """
    candidates = candidates / np.linalg.norm(candidates, axis=1, keepdims=True)
    for threshold in (1e-10, 0.25):
        candidates = candidates - (candidates @ basis.T) @ basis
        eigvals, eigvecs = np.linalg.eigh(candidates @ candidates.T)
        independent = eigvals > threshold
        candidates = (
            eigvecs[:, independent] / np.sqrt(eigvals[independent])
        ).T @ candidates
    return candidates


def _normalize_signs(directions: np.ndarray) -> np.ndarray:
    """Flip each row so that its entry of largest magnitude, the first on ties, is positive."""
    max_indices = np.abs(directions).round(12).argmax(axis=1, keepdims=True)
    return directions * np.sign(np.take_along_axis(directions, max_indices, axis=1))


def fit_basis(
    stored_df: DataFrame, vector_col: str, width: int, k: int, seed: int = 1
) -> Basis:
    """Fit the mean and up to `k` principal components, each with its largest entry positive."""
    examples = Examples.over(
        stored_df.select(F.col(vector_col).alias("vector")), least=400
    )
    totals = examples.total(_count_and_sum, np.zeros(1 + width))
    mean = totals[1:] / max(totals[0], 1)
    block_size = k + SPARE_DIRECTIONS
    basis = products = np.empty((0, width))
    residuals = np.random.default_rng(seed).normal(size=(block_size, width))
    while len(block := _orthonormalize_candidates(residuals, basis)):
        totals = examples.total(_scatter_product, np.vstack([mean, block])).reshape(
            -1, width
        )
        basis = np.vstack([basis, block])
        products = np.vstack([products, totals[1:]])
        eigvals, eigvecs = np.linalg.eigh(products @ basis.T)
        eigvals = eigvals[::-1][:block_size]
        eigvecs = eigvecs.T[::-1][:block_size].copy()
        directions = eigvecs @ basis
        residuals = eigvecs @ products - eigvals[:, None] * directions
        unconverged = (
            np.linalg.norm(residuals, axis=1) > NEGLIGIBLE_RESIDUAL * eigvals[0]
        )
        if not unconverged[:k].any():
            break
        residuals = residuals[unconverged]
    eigvals = eigvals[:k][eigvals[:k] > NEGLIGIBLE_STRENGTH**2 * eigvals[0]]
    variance_shares = eigvals / totals[0].sum()
    return Basis(
        mean,
        _normalize_signs(directions[: len(eigvals)]),
        np.sqrt(eigvals),
        variance_shares,
    )
