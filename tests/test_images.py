"""Tests for image augmentation, the facial expression classifier and PCA."""

import math

import numpy as np
import pandas as pd
import pytest

from modelyard.models.image_classifier import fit_image_classifier, pack_images
from modelyard.models.pca import Basis, fit_basis
from modelyard.operators.columns import create_small_table
from modelyard.operators.partial_sums import Examples
from modelyard.plans.images import classifier, folders, pixels, runs, sql
from modelyard.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    to_pandas,
    run_sql,
    write_tables,
)


def read_images(data_dir):
    return (
        run_sql(sql.PARSED_IMAGES, data_dir)
        .to_pandas()
        .set_index("image_id")
        .sort_index()
    )


def compute_face_svd(data_dir):
    """Return centred faces in id order, with exact singular values and sign-normalized components."""
    selected = (
        run_sql(sql.SELECTED_FILES, data_dir)
        .to_pandas()
        .query("kind == 'face' and intact")
    )
    files = pd.read_parquet(f"{data_dir}/image_files.parquet").set_index("file_id")
    faces = np.stack(files.pixels[sorted(selected.file_id)])
    _, singular_values, components = np.linalg.svd(
        faces - faces.mean(axis=0), full_matrices=False
    )
    components = np.array(
        [row * np.sign(row[np.abs(row).argmax()]) for row in components]
    )
    return (
        faces - faces.mean(axis=0),
        singular_values,
        components[singular_values > 1e-6 * singular_values[0]],
    )


def test_augmented_pixels_match_sampled_transform_parameters(spark, odd_dir):
    sources = read_images(odd_dir).dropna(subset="label")
    result = pixels.augment_images(spark, odd_dir).collect()
    assert sorted(row[:2] for row in result) == [
        (n, copy) for n in sources.index for copy in (0, 1)
    ]
    assert len({row.angle for row in result}) == len(result)
    assert {r.flipped for r in result} == {True, False}
    for row in result:
        assert abs(row.angle) <= 3 and max(abs(row.shift_x), abs(row.shift_y)) <= 4.8
        cos = math.cos(math.radians(row.angle))
        sin = math.sin(math.radians(row.angle))
        source = sources.pixels[row.image_id]
        for i, intensity in enumerate(row.pixels):
            dy = i // 48 - 23.5
            dx = (i % 48 - 23.5) * (-1 if row.flipped else 1)
            x = min(max(math.floor(24 + dx * cos - dy * sin + row.shift_x), 0), 47)
            y = min(max(math.floor(24 + dx * sin + dy * cos + row.shift_y), 0), 47)
            assert intensity == source[48 * y + x]


def test_rejected_pixel_rows_are_quarantined_with_raw_text(spark, odd_dir, store):
    pixels.ingest_pixel_rows(spark, odd_dir, store.root)
    statuses = read_images(odd_dir).status
    quarantined = to_pandas(store.read_table("quarantine"), "image_id")
    assert quarantined.status.tolist() == statuses[statuses != "ok"].tolist()
    assert quarantined.raw_pixels[0].startswith("256 ")


def test_trained_run_is_accurate_and_reused_for_inference(spark, small_dir, store):
    history = to_pandas(
        classifier.train_image_classifier(spark, small_dir, store.root, epochs=20),
        "epoch",
    )
    labels = read_images(small_dir).label
    last_epoch = history.iloc[-1]
    assert history.epoch.tolist() == list(range(1, 21))
    assert (last_epoch.n_valid, last_epoch.n_train + last_epoch.n_valid) == (
        labels.count() // 7,
        labels.count(),
    )
    assert (
        last_epoch.valid_accuracy > 0.8
        and last_epoch.train_loss < history.train_loss[0]
    )

    classifier.train_image_classifier(spark, small_dir, store.root, epochs=1)
    assert [store.read_table(f"run-{n}/history").count() for n in (1, 2)] == [20, 1]
    result = to_pandas(classifier.classify_images(spark, small_dir, store.root, run=1))
    held_out = result[result.held_out]
    correct = held_out.predicted == held_out.image_id.map(labels)
    assert correct.mean() == pytest.approx(last_epoch.valid_accuracy)

    confusion_cells = classifier.evaluate_image_classifier(
        spark, small_dir, store.root, run=1
    ).collect()
    assert sorted(cell[:2] for cell in confusion_cells) == [
        (a, b) for a in range(7) for b in range(7)
    ]
    for cell in confusion_cells:
        class_rows = held_out[held_out.image_id.map(labels) == cell.true_class]
        ids = sorted(class_rows.image_id[class_rows.predicted == cell.predicted_class])
        assert cell[2:] == (
            len(ids),
            len(ids) / len(class_rows) if len(class_rows) else None,
            ids,
        )
    logged_scores = store.read_table("run-1/validation_scores")
    labelled_scores = runs.label_scores(
        logged_scores, read_table(spark, small_dir, "pixel_rows")
    )
    assert labelled_scores.where("predicted = label").count() == correct.sum()


def test_training_is_independent_of_partition_count(spark, small_dir):
    labelled = pixels.read_images(spark, small_dir).dropna(subset="label")
    models = []
    packed_df = pack_images(labelled, "image_id", 48).rows.selectExpr(
        "*", "image_id % 7 = 0 as held_out"
    )
    for partitions in (2, 16):
        examples = Examples.over(packed_df.repartition(partitions, "image_id"))
        assert examples.partitions == partitions
        models.append(
            fit_image_classifier(examples, "image_id", 48, 7, epochs=3, seed=1)
        )
    np.testing.assert_allclose(models[0][0].weights, models[1][0].weights, atol=1e-8)
    assert_same_rows(models[0][1], models[1][1])


def test_invalid_images_retain_output_row_and_id(spark, odd_dir, store):
    result = to_pandas(
        classifier.classify_images(spark, odd_dir, store.root, epochs=2), "image_id"
    )
    images = read_images(odd_dir).reset_index()
    assert result.probs.isna().equals(images.pixels.isna())
    assert result.probs.isna().equals(result.status == "invalid")
    assert images.label.notna().equals(result.status == "labelled")
    np.testing.assert_allclose(np.stack(result.probs.dropna()).sum(axis=1), 1)
    np.testing.assert_array_equal(result.probs[0], result.probs[1])
    predicted = (
        result.predicted[images.split == "test"]
        .astype("Int64")
        .astype("string")
        .fillna("")
    )
    assert read_csv_rows(store, "run-1/answers") == [
        ["id", "label"],
        *([str(n), p] for n, p in enumerate(predicted)),
    ]


def test_saliency_peaks_in_discriminative_region(spark, tmp_path):
    rng, rows = np.random.default_rng(0), []
    regions = np.s_[6:12, 18:30], np.s_[36:42, 18:30]
    for image_id in range(64):
        image = rng.integers(100, 110, (48, 48))
        image[regions[image_id % 2]] = 250
        split = "test" if image_id < 4 else "train"
        rows.append((image_id, split, image_id % 2, " ".join(map(str, image.ravel()))))
    data_dir = write_tables(
        tmp_path,
        pixel_rows=[*rows, (98, "test", None, "0 " * 2304), (99, "test", None, "")],
    )
    masks = classifier.image_saliency_masks(spark, data_dir, epochs=6)
    *result, black_image = masks.orderBy("image_id").collect()
    assert [row.predicted for row in result] == [0, 1, 0, 1] and not any(
        black_image.heat
    )
    for row in result:
        heatmap = np.array(row.heat)
        intensities = np.array(rows[row.image_id][3].split(), int)
        assert heatmap.min() >= 0
        assert (
            heatmap.max() == heatmap.reshape(48, 48)[regions[row.predicted]].max() == 1
        )
        np.testing.assert_allclose(
            row.masked, np.where(heatmap > 0.5, intensities, intensities.mean())
        )


def test_history_adds_new_runs_without_duplicates(spark, odd_dir, tiny_dir, store):
    row_counts = [
        runs.image_validation_curves(spark, d, store.root).count()
        for d in (odd_dir, tiny_dir, odd_dir)
    ]
    assert store.read_table("history").count() == row_counts[0] + row_counts[1]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_face_components_match_full_svd(spark, request, store, folder):
    data_dir = request.getfixturevalue(folder)
    faces, singular_values, components = compute_face_svd(data_dir)
    eigenfaces = to_pandas(folders.eigenfaces(spark, data_dir, store.root), "component")
    np.testing.assert_allclose(np.stack(eigenfaces.loading), components[:9], atol=2e-9)
    np.testing.assert_allclose(
        eigenfaces.singular_value, singular_values[: len(eigenfaces)]
    )
    np.testing.assert_allclose(
        eigenfaces.variance_share, eigenfaces.singular_value**2 / np.sum(faces**2)
    )
    np.testing.assert_allclose(
        Basis.from_table(store.read_table("basis")).directions,
        components[:9],
        atol=1e-9,
    )

    coordinates = faces @ components[:60].T
    result = to_pandas(
        folders.face_coordinates(spark, data_dir), "file_id", "component"
    )
    np.testing.assert_allclose(result.coordinate, coordinates.ravel(), atol=1e-6)

    mse = np.mean((faces - coordinates @ components[:60]) ** 2, axis=1) / 255**2
    errors = to_pandas(folders.face_reconstruction_error(spark, data_dir), "file_id")
    np.testing.assert_allclose(errors.rmse, np.sqrt(mse), atol=1e-9)
    np.testing.assert_allclose(errors.overall_rmse, np.sqrt(mse.mean()), atol=1e-9)


def test_components_converge_with_flat_spectrum_and_large_mean(spark):
    rows = np.random.default_rng(0).normal(1e4, 1, (600, 120))
    basis = fit_basis(
        create_small_table(spark, zip(rows), "v array<double>"), "v", 120, 3
    )
    components = np.linalg.svd(rows - rows.mean(axis=0))[2][:3]
    np.testing.assert_allclose(
        np.abs(basis.directions @ components.T), np.eye(3), atol=1e-9
    )


def test_identical_faces_have_no_components_and_zero_reconstruction_error(
    spark, tmp_path
):
    face = [i % 251 for i in range(4096)]
    data_dir = write_tables(
        tmp_path, image_files=[(n, "f", "A00", 64, 64, face) for n in range(3)]
    )
    assert folders.face_coordinates(spark, data_dir).isEmpty()
    errors = folders.face_reconstruction_error(spark, data_dir).collect()
    assert {row[1:] for row in errors} == {(0, 0)}
