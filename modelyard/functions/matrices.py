"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Relative error tolerance for distances computed by matrix multiplication.
DISTANCE_TOLERANCE = 1e-10


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a 1-D NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), -1).astype(dtype, copy=False)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert each entry along the first axis to an Arrow list, flattening the remaining axes."""
    width = int(np.prod(matrix.shape[1:]))
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_blobs(matrix: np.ndarray) -> pa.Array:
    """Serialise each row to raw bytes, so Spark transfers it without per-element overhead."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * matrix[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def decode_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> np.ndarray:
    """Deserialise binary blobs into a single flat array of `dtype`."""
    parts = [np.empty(0, np.uint8)]
    for chunk in filter(len, getattr(blobs, "chunks", [blobs])):
        _, offsets, data = (chunk := chunk.cast(pa.large_binary())).buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        parts.append(np.frombuffer(data, np.uint8)[start:end])
    return np.concatenate(parts).view(dtype)


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `rows` rows to keep the resulting matrices small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def rowwise_product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `rows @ matrix` without BLAS, whose rounding depends on a row's batch position."""
    return np.einsum("ij,jk->ik", rows, matrix)


def squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared Euclidean distances and an error bound for each row of `left`."""
    left, right = left - right[0], right - right[0]
    left_sq_norms = np.square(left).sum(axis=1)[:, None]
    right_sq_norms = np.square(right).sum(axis=1)
    sq_distances = (-2 * left) @ right.T
    sq_distances += right_sq_norms
    sq_distances += left_sq_norms
    return sq_distances, DISTANCE_TOLERANCE * (left_sq_norms + right_sq_norms.max())


def positions_in_runs(labels: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based index within its label group. `labels` must be sorted."""
    return np.arange(len(labels)) - np.searchsorted(labels, labels)


def select_top_k_candidates(
    costs: np.ndarray,
    k: int,
    max_costs: np.ndarray,
    tolerance: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's `k` lowest costs, up to `max_costs`.

    Costs within `tolerance` of the cutoff are included as ties.
    """
    max_costs = np.array(max_costs, float)[:, None]
    exceeds_k = np.count_nonzero(costs <= max_costs, axis=1) > k
    if exceeds_k.any():
        max_costs[exceeds_k, 0] = np.partition(costs[exceeds_k], k - 1, axis=1)[
            :, k - 1
        ]
    return np.divmod(np.flatnonzero(costs <= max_costs + tolerance), costs.shape[1])
