"""Test neighbour search, spectra and the dimension regressor against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from modelyard.models.support_vectors import fit_linear_svr
from modelyard.operators.columns import create_small_table
from modelyard.operators.neighbours import PointSets
from modelyard.plans.images.sql import THUMBNAILS
from modelyard.plans.points import dimensions, geometry, sql
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    to_pandas,
    limits,
    run_sql,
    write_tables,
)


def read_valid_vector_rows(data_dir, table, column):
    rows = pd.read_parquet(f"{data_dir}/{table}.parquet")
    return rows[
        [v is not None and len(v) == 100 and np.isfinite(v).all() for v in rows[column]]
    ]


def compute_mean_spectrum(vectors, anchors, k):
    """Average the normalized singular values of each anchor's `k` nearest neighbours.

    `vectors` is a Series of arrays indexed by id.
    """
    points = pd.DataFrame(np.stack(vectors).astype(float), vectors.index).sort_index()
    spectra = []
    for anchor in anchors:
        distances = np.square(points - points.loc[anchor]).sum(axis=1).drop(anchor)
        neighbours = points.loc[distances.sort_values(kind="stable").index[:k]]
        if len(neighbours.drop_duplicates()) > 1:
            values = np.linalg.svd(neighbours - neighbours.mean(), compute_uv=False)
            spectra.append(np.pad(values / values[0], (0, 100 - len(values))))
    return np.mean(spectra, axis=0) if spectra else None


def compute_dual_bound(design, labels, cost):
    """Compute a lower bound on the SVR objective using dual coordinate ascent."""
    multipliers = np.zeros(len(labels))
    weights = np.zeros(design.shape[1])
    for row in np.random.default_rng(0).integers(0, len(labels), 1_000_000):
        step = (labels[row] - design[row] @ weights) / (design[row] @ design[row])
        step = min(max(multipliers[row] + step, -cost), cost) - multipliers[row]
        multipliers[row] += step
        weights += step * design[row]
    return multipliers @ labels - weights @ weights / 2


@pytest.fixture(scope="module")
def weights(spark, odd_dir):
    return to_pandas(
        dimensions.fit_dimension_regressor(spark, odd_dir), "term"
    ).weight.to_numpy()


@pytest.mark.parametrize(("folder", "tile_rows"), [("odd_dir", 4), ("small_dir", 100)])
def test_tiled_search_matches_brute_force(spark, request, folder, tile_rows):
    data_dir = request.getfixturevalue(folder)
    with limits(spark, tile_rows=tile_rows):
        result = geometry.point_neighbours(spark, data_dir)
        assert_same_rows(result, run_sql(sql.NEAREST_NEIGHBOURS, data_dir))


def test_approximate_search_meets_target_recall_across_dimensions(spark, tmp_path):
    rng = np.random.default_rng(0)
    subspaces = {
        d: rng.normal(size=(1200, d)) @ rng.normal(size=(d, 100)) for d in (2, 10, 60)
    }
    rows = [
        (d, vec)
        for d, points in subspaces.items()
        for vec in [*points, *[points[0]] * 200]
    ]
    data_dir = write_tables(
        tmp_path, set_points=[(n, *row) for n, row in enumerate(rows)]
    )
    with limits(spark, tile_rows=150):
        result = to_pandas(
            geometry.approximate_point_neighbours(spark, data_dir), "point_id", "place"
        )
    exact = run_sql(sql.NEAREST_NEIGHBOURS, data_dir).to_pandas()
    assert (
        len(result)
        == len(result.drop_duplicates(["point_id", "neighbour_id"]))
        == len(exact)
    )
    hits = (
        result.distance
        <= result.point_id.map(exact.groupby("point_id").distance.max()) + 1e-9
    )
    assert hits.groupby(result.set_id).mean().min() >= 0.9 and not hits.all()


def test_fraction_of_pairs_compared_decreases_with_set_size(spark):
    rng = np.random.default_rng(0)
    sizes = (1000, 4000, 16_000)
    rows = [(size, vec) for size in sizes for vec in rng.normal(size=(size, 8))]
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    points = create_small_table(
        spark, indexed_rows, "id long, size long, vec array<double>"
    )
    result = PointSets.of(points, "size", "id", "vec").approximate_neighbours(
        5, 0.9, 256, seed=1
    )
    tree_counts = dict(result.select("group", "trees").distinct().collect())
    small, medium, large = (tree_counts[size] * 256 / size for size in sizes)
    assert small > medium > large and large < 0.25


@pytest.mark.parametrize("tile_rows", [None, 8])
def test_local_spectra_average_over_anchor_neighbourhoods(spark, odd_dir, tile_rows):
    points = read_valid_vector_rows(odd_dir, "set_points", "vec").set_index("point_id")
    with limits(spark, tile_rows=tile_rows):
        result = geometry.local_spectra(spark, odd_dir, anchors=10, k=6).collect()
    assert {
        row.set_id: row.n_points for row in result
    } == points.set_id.value_counts().to_dict()
    for row in result:
        assert row.anchor_ids == sorted(set(row.anchor_ids))
        assert len(row.anchor_ids) == min(10, row.n_points)
        expected = compute_mean_spectrum(
            points.vec[points.set_id == row.set_id], row.anchor_ids, 6
        )
        assert row.spectrum == (
            None if expected is None else pytest.approx(expected, abs=1e-7)
        )


def test_regressor_objective_is_within_tolerance_of_dual_bound(spark, small_dir):
    examples = read_valid_vector_rows(small_dir, "calibration_sets", "spectrum").dropna(
        subset="true_dim"
    )
    design = np.insert(np.stack(examples.spectrum), 0, 1, axis=1)
    labels = examples.true_dim.to_numpy()
    result = to_pandas(dimensions.fit_dimension_regressor(spark, small_dir), "term")
    coefficients = result.weight.to_numpy()
    objective = (
        coefficients @ coefficients / 2
        + 4.5 * np.abs(labels - design @ coefficients).sum()
    )
    assert (result.objective[0], result.n_examples[0]) == (
        pytest.approx(objective),
        len(labels),
    )
    assert objective <= 1.001 * compute_dual_bound(design, labels, 4.5)


@pytest.mark.parametrize(("slope", "outlier"), [(2.0, 1e6), (0.0, 0.0)])
def test_regressor_is_robust_to_outlier(spark, slope, outlier):
    rows = [(n, [n / 10], outlier if n == 50 else slope * n / 10) for n in range(100)]
    examples = create_small_table(
        spark, rows, "id int, features array<double>, label double"
    )
    regressor = fit_linear_svr(examples, "id", 1, cost=4.5)
    assert regressor.weights == pytest.approx((0, slope), abs=0.05)


def test_set_dimension_estimates_apply_regressor_to_spectra(
    spark, odd_dir, store, weights
):
    points = read_valid_vector_rows(odd_dir, "set_points", "vec").set_index("point_id")
    result = sorted(
        dimensions.estimate_set_dimensions(spark, odd_dir, store.root).collect()
    )
    for row in result:
        vectors = points.vec[points.set_id == row.set_id]
        if (spectrum := compute_mean_spectrum(vectors, vectors.index, 199)) is None:
            assert row.estimate is None and row.log_dim is None
        else:
            assert row.estimate == pytest.approx(
                weights[0] + weights[1:] @ spectrum, abs=1e-5
            )
            assert row.log_dim == pytest.approx(np.log(max(round(row.estimate), 1)))
    header, *csv_rows = read_csv_rows(store, "answers")
    assert header == ["SetId", "LogDim"]
    assert [int(csv_row[0]) for csv_row in csv_rows] == [r.set_id for r in result]


def test_clip_dimension_estimates_use_frame_thumbnails(spark, odd_dir, weights):
    files = pd.read_parquet(f"{odd_dir}/image_files.parquet").merge(
        run_sql(THUMBNAILS, odd_dir).to_pandas()
    )
    is_frame = files.file_name.str.fullmatch(r"hand(\..*)?")
    frames = files[(files.folder == "clip") & is_frame].features
    moving, static = (
        dimensions.estimate_clip_dimensions(spark, odd_dir).orderBy("folder").collect()
    )
    estimate = weights[0] + weights[1:] @ compute_mean_spectrum(
        frames, frames.index, 199
    )
    assert moving[1:] == (
        10,
        pytest.approx(estimate, abs=1e-5),
        max(round(estimate), 1),
    )
    assert static[1:] == (3, None, None)
