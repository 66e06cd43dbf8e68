"""Tests for the correctness and pruning of exact nearest-neighbour search over pivot cells."""

import numpy as np
import pyarrow as pa

from modelyard.functions.matrices import to_lists
from modelyard.operators import neighbours, pivots
from modelyard.operators.neighbours import PointSets
from tests.support import to_pandas, limits


def search(spark, point_sets):
    """Return the ids of each point's five nearest neighbours; ids are sequential across sets."""
    vectors = np.vstack(point_sets)
    set_ids = np.repeat(range(len(point_sets)), [*map(len, point_sets)])
    table = pa.table(
        {"set": set_ids, "id": np.arange(len(set_ids)), "vec": to_lists(vectors)}
    )
    neighbours_df = PointSets.of(
        spark.createDataFrame(table), "set", "id", "vec"
    ).neighbours(5)
    return (
        to_pandas(neighbours_df, "id", "place")
        .neighbour_id.to_numpy()
        .reshape(len(vectors), 5)
    )


def find_nearest_neighbours(vectors, query_index):
    distances = np.linalg.norm(vectors - vectors[query_index], axis=1)
    distances[query_index] = np.inf
    candidates = np.flatnonzero(distances <= np.partition(distances, 4)[4])
    return candidates[distances[candidates].argsort(kind="stable")[:5]]


def test_nested_cell_search_is_exact_with_ties_duplicates_and_outliers(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    lattice = np.pad(np.indices((30, 30)).reshape(2, -1).T, ((0, 0), (0, 28))) + 1e6
    plane = rng.standard_cauchy(size=(600, 2)) @ rng.normal(size=(2, 30))
    point_sets = [
        lattice,
        np.vstack([plane, plane[[0] * 300]]),
        rng.normal(size=(500, 30)),
    ]
    monkeypatch.setattr(pivots, "FAN_OUT", 8)
    with limits(spark, tile_rows=30):
        actual = search(spark, point_sets)
    offsets = np.cumsum([0, *map(len, point_sets)])
    expected = [
        offset + find_nearest_neighbours(points, n)
        for offset, points in zip(offsets, point_sets)
        for n in range(len(points))
    ]
    np.testing.assert_array_equal(actual, expected)


def test_search_prunes_most_cell_pairs_on_large_3d_manifold(spark, monkeypatch):
    rng = np.random.default_rng(1)
    recorded_queries = []
    original_search = neighbours._search
    points = np.tanh(rng.normal(size=(200_000, 3)) @ rng.normal(size=(3, 12)) / 4)

    def record_search(queries, *args):
        recorded_queries.append(
            to_pandas(queries.selectExpr("id", "string(cell) as cell"))
        )
        return original_search(queries, *args)

    monkeypatch.setattr(neighbours, "_search", record_search)
    actual = search(spark, [points])
    for query_index in rng.integers(0, len(points), 100):
        np.testing.assert_array_equal(
            actual[query_index], find_nearest_neighbours(points, query_index)
        )

    local_queries, cross_cell_queries = recorded_queries
    cell_sizes = local_queries.cell.value_counts()
    n_cell_pairs = len(cell_sizes) + len(
        cross_cell_queries.merge(local_queries, on="id").drop_duplicates(
            ["cell_x", "cell_y"]
        )
    )
    n_comparisons = sum(rows.cell.map(cell_sizes).sum() for rows in recorded_queries)
    assert 0 < len(cross_cell_queries) < len(points)
    assert (
        n_cell_pairs < 0.2 * len(cell_sizes) ** 2
        and n_comparisons < 0.03 * len(points) ** 2
    )
