"""Image classification by logistic regression on a fixed bank of max-pooled edge filters."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.draws import uniform_draws
from modelyard.functions.matrices import decode_blobs, to_lists
from modelyard.functions.numeric import EPSILON
from modelyard.models.logistic import LogisticModel, Trainer
from modelyard.operators.images import (
    IMAGES_PER_SLICE,
    Augmentation,
    correlate,
    max_pool,
    to_images,
    warp,
)
from modelyard.operators.partial_sums import Examples
from modelyard.session import materialize
from modelyard.sources.journal import Journal

# Sobel filters, in row-major order, for vertical, horizontal and the two diagonal edges.
EDGE_FILTERS = (
    (-1, 0, 1, -2, 0, 2, -1, 0, 1),
    (-1, -2, -1, 0, 0, 0, 1, 2, 1),
    (0, 1, 2, -1, 0, 1, -2, -1, 0),
    (-2, -1, 0, -1, 0, 1, 0, 1, 2),
)
POOL_SIZE = 3
PENALTY = 30.0


def edge_features(images: np.ndarray) -> np.ndarray:
    """Downsample by 2, max-pool positive and negative edge responses, and normalize per image."""
    row_sums = images[:, ::2].astype(np.int16) + images[:, 1::2]
    downsampled = row_sums[:, :, ::2] + row_sums[:, :, 1::2]
    # Fortran order makes the batch axis contiguous, so NumPy operates on long runs of memory.
    downsampled = np.asfortranarray(downsampled)
    responses = [correlate(downsampled, kernel) for kernel in EDGE_FILTERS]
    pooled = [
        max_pool(sign * response, POOL_SIZE)
        for response in responses
        for sign in (1, -1)
    ]
    features = np.sqrt(np.maximum(np.stack(pooled, axis=1), 0), dtype=np.float32)
    features = np.ascontiguousarray(features).reshape(len(images), -1)
    features -= features.mean(axis=1, keepdims=True)
    return features / (features.std(axis=1, keepdims=True) + np.float32(EPSILON))


def _is_correct(outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return outputs.argmax(axis=1) == targets.argmax(axis=1)


def _batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def _blobs_to_matrix(blobs: pa.Array, dtype: type) -> np.ndarray:
    return decode_blobs(blobs, dtype).reshape(len(blobs), -1)


def pack_images(df: DataFrame, key: str, image_size: int) -> Examples:
    """Build training examples of `key`, `label`, and binary-encoded `pixels` and edge features."""

    @F.arrow_udf("struct<image: binary, features: binary>")
    def pack(pixels: pa.Array) -> pa.Array:
        images = to_images(pixels, image_size, np.uint8)
        features = (
            edge_features(images[batch]) for batch in _batch_slices(len(images), 256)
        )
        columns = (
            [row.tobytes() for row in rows] for rows in (images, np.vstack([*features]))
        )
        return pa.StructArray.from_arrays([*columns], ["image", "features"])

    packed = df.select(key, "label", pack("pixels").alias("packed"))
    return Examples.over(
        materialize(packed.select(key, "label", "packed.*")), least=128
    )


def fit_image_classifier(
    examples: Examples,
    key: str,
    image_size: int,
    n_classes: int,
    epochs: int,
    seed: int,
    journal: Journal | None = None,
) -> tuple[LogisticModel, DataFrame]:
    """Train on packed images, with new augmentations each epoch for those not `held_out`."""

    def encode(
        rows: pa.RecordBatch, epoch: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        targets = np.eye(n_classes)[rows["label"]]
        if epoch is None:
            return _blobs_to_matrix(rows["features"], np.float32), targets
        images = _blobs_to_matrix(rows["image"], np.uint8).reshape(
            -1, image_size, image_size
        )
        uniform = uniform_draws(rows[key], [seed, epoch], 4).astype(np.float32)
        params = np.array(Augmentation().draws(uniform, image_size))
        warped = (
            warp(images[batch], *params[:, batch])
            for batch in _batch_slices(len(rows), IMAGES_PER_SLICE)
        )
        return edge_features(np.concatenate([*warped])), targets

    n_features = edge_features(np.zeros((1, image_size, image_size), np.uint8)).shape[1]
    trainer = Trainer(
        (n_features, n_classes),
        True,
        epochs,
        _is_correct,
        PENALTY,
        encode=encode,
        augments=True,
    )
    return trainer.fit(examples, journal)


@dataclass(frozen=True)
class ImageClassifier:
    """Applies a fitted model to columns of square images."""

    model: LogisticModel
    side: int

    def probabilities(self, pixels: Column | str) -> Column:
        """Return the class probabilities, or null for a null image."""

        @F.arrow_udf("array<double>")
        def classify(rows: pa.Array) -> pa.Array:
            not_null = np.asarray(rows.is_valid())
            images = to_images(rows.drop_null(), self.side, np.uint8)
            probs = np.empty((len(images), self.model.weights.shape[1]))
            for batch in _batch_slices(len(images), 256):
                probs[batch] = self.model.predict(edge_features(images[batch]))
            return to_lists(probs).take(pa.array(not_null.cumsum() - 1, mask=~not_null))

        return classify(pixels)

    def saliency(self, pixels: Column | str, patch_size: int) -> Column:
        """Return a saliency map with a value from 0 to 1 for each pixel.

        Uses occlusion analysis (Zeiler and Fergus 2014): fill each patch with the image mean and
        measure the drop in the predicted class's log odds.
        """
        axis_ids = np.arange(self.side) // patch_size
        patch_ids = axis_ids[:, None] * (axis_ids[-1] + 1) + axis_ids
        # Mask 0 occludes nothing, and mask n + 1 occludes patch n.
        masks = patch_ids == np.arange(-1, patch_ids.max() + 1)[:, None, None]

        def compute_heatmap(image: np.ndarray) -> np.ndarray:
            features = edge_features(np.where(masks, np.uint8(image.mean()), image))
            probs = self.model.predict(features, np.matmul) + 1e-30
            predicted = probs[0].argmax()
            log_odds = np.log(probs[:, predicted]) - np.log(
                np.delete(probs, predicted, 1).sum(axis=1)
            )
            drops = np.maximum(log_odds[0] - log_odds[1:], 0).round(4)
            return (drops / max(drops.max(), EPSILON))[patch_ids].astype(np.float32)

        @F.arrow_udf("array<float>")
        def heat_maps(rows: pa.Array) -> pa.Array:
            return to_lists(
                np.array(
                    [
                        compute_heatmap(image)
                        for image in to_images(rows, self.side, np.uint8)
                    ]
                )
            )

        return heat_maps(pixels)
