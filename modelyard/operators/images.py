"""Shuffle-free image parsing, augmentation and filtering on Arrow batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import (
    flatten_lists,
    slice_batches,
    to_lists,
    to_matrix,
)
from modelyard.functions.numeric import EPSILON, random_uniform
from modelyard.operators.columns import schema_string

# Images per NumPy call, kept small so that intermediate arrays fit in the CPU cache.
IMAGES_PER_SLICE = 32

# Space-separated integers from 0 to 255. Leading, trailing and repeated spaces are allowed.
PIXEL_LINE_PATTERN = r"\A *(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?: +|\z))+\z"

WARP_PARAMS = ("angle", "shift_x", "shift_y", "flipped")


@dataclass(frozen=True)
class Augmentation:
    """Maximum rotation and shift (as a fraction of image size). The flip probability is 0.5."""

    degrees: float = 3.0
    shift_share: float = 0.1

    def draws(self, uniform_samples: Sequence, image_size: int) -> tuple:
        """Convert four uniform random columns or arrays to `WARP_PARAMS` values."""
        rotation, shift_x, shift_y, flip = (2 * value - 1 for value in uniform_samples)
        max_shift = self.shift_share * image_size
        return (
            rotation * self.degrees,
            shift_x * max_shift,
            shift_y * max_shift,
            flip < 0,
        )


def parse_pixels(text: Column, n_pixels: int) -> Column:
    """Parse exactly `n_pixels` space-separated greyscale values, returning null if invalid.

    Arrow's string kernels do this several times faster than `split` and `cast`.
    """

    @F.arrow_udf("array<int>")
    def parse(lines: pa.Array) -> pa.Array:
        valid_lines = pc.if_else(
            pc.match_substring_regex(lines, PIXEL_LINE_PATTERN), lines, None
        )
        values = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(valid_lines))
        values = values.cast(pa.list_(pa.int32()))
        return pc.if_else(
            pc.equal(pc.list_value_length(values), n_pixels), values, None
        )

    return parse(text)


def to_images(pixels: pa.Array, image_size: int, dtype: type = np.int32) -> np.ndarray:
    return (
        flatten_lists(pixels)
        .astype(dtype, copy=False)
        .reshape(-1, image_size, image_size)
    )


def warp(images: np.ndarray, *params: np.ndarray) -> np.ndarray:
    """Flip, rotate and shift square images by `WARP_PARAMS`, using nearest-neighbour sampling."""
    angle, shift_x, shift_y, flipped = (
        np.asarray(param)[:, None, None] for param in params
    )
    n_images, image_size, _ = images.shape
    centre = (image_size - 1) / 2
    offsets = np.arange(image_size, dtype=angle.dtype) - centre
    x = np.where(flipped, -offsets, offsets)
    y = offsets[:, None]
    cos = np.cos(np.radians(angle))
    sin = np.sin(np.radians(angle))

    def to_pixel_index(coords: np.ndarray) -> np.ndarray:
        return np.clip(coords, 0, image_size - 1).astype(np.int32)

    columns = to_pixel_index((centre + 0.5 + shift_x + x * cos) - y * sin)
    rows = to_pixel_index((centre + 0.5 + shift_y + x * sin) + y * cos)
    image_offsets = (
        np.arange(n_images, dtype=np.int32)[:, None, None] * image_size * image_size
    )
    return images.take(image_offsets + rows * image_size + columns)


def correlate(images: np.ndarray, kernel: Sequence[int]) -> np.ndarray:
    """Cross-correlate images with a 3x3 kernel given in row-major order, without padding."""
    size = images.shape[1] - 2
    output = np.zeros((len(images), size, size), images.dtype)
    for index, weight in enumerate(kernel):
        row, column = divmod(index, 3)
        if weight:
            output += weight * images[:, row : row + size, column : column + size]
    return output


def max_pool(feature_maps: np.ndarray, pool_size: int) -> np.ndarray:
    """Max-pool over non-overlapping square windows, dropping incomplete windows at the edges."""
    end = feature_maps.shape[1] // pool_size * pool_size
    pooled_rows = np.maximum.reduce(
        [feature_maps[:, start:end:pool_size] for start in range(pool_size)]
    )
    return np.maximum.reduce(
        [pooled_rows[:, :, start:end:pool_size] for start in range(pool_size)]
    )


def augment(
    df: DataFrame,
    key: str,
    image_size: int,
    n_copies: int,
    seed: int,
    limits=Augmentation(),
) -> DataFrame:
    """Replace each image with `n_copies` warped copies, adding `copy_no` and `WARP_PARAMS`."""
    uniform_samples = [
        random_uniform(seed, key, "copy_no", F.lit(name)) for name in WARP_PARAMS
    ]
    copies_df = df.withColumn(
        "copy_no", F.explode(F.lit(list(range(n_copies))).cast("array<int>"))
    )
    copies_df = copies_df.withColumns(
        dict(zip(WARP_PARAMS, limits.draws(uniform_samples, image_size)))
    )

    def warp_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, IMAGES_PER_SLICE):
            warped = warp(
                to_images(batch["pixels"], image_size),
                *(batch[name] for name in WARP_PARAMS),
            )
            yield batch.drop_columns("pixels").append_column("pixels", to_lists(warped))

    passthrough_cols = [column for column in copies_df.columns if column != "pixels"]
    return copies_df.mapInArrow(
        warp_batches, f"{schema_string(copies_df, passthrough_cols)}, pixels array<int>"
    )


def rms_normalize(df: DataFrame) -> DataFrame:
    """Replace `pixels` with their root mean square `rms` and `features` scaled to unit RMS."""
    passthrough_cols = [column for column in df.columns if column != "pixels"]

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, IMAGES_PER_SLICE):
            pixels = to_matrix(batch["pixels"])
            rms = np.sqrt(np.square(pixels).mean(axis=1))
            features = to_lists((pixels / (rms[:, None] + EPSILON)).astype(np.float32))
            yield batch.select(passthrough_cols).append_column(
                "rms", rms
            ).append_column("features", features)

    schema = f"{schema_string(df, passthrough_cols)}, rms double, features array<float>"
    return df.mapInArrow(normalize_batches, schema)


def filter_responses(
    df: DataFrame,
    key: str,
    image_size: int,
    kernels: Sequence[Sequence[int]],
    pool_size: int | None = 2,
) -> DataFrame:
    """Compute the mean ReLU activation and optional `pooled` map per image and 3x3 int kernel."""

    def apply_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, IMAGES_PER_SLICE):
            images = to_images(batch["pixels"], image_size)
            for filter_no, kernel in enumerate(kernels):
                activations = np.maximum(correlate(images, kernel), 0)
                columns = {
                    key: batch[key],
                    "filter_no": np.full(len(batch), filter_no, np.int32),
                    "mean_activation": activations.mean(axis=(1, 2)),
                }
                if pool_size:
                    columns["pooled"] = to_lists(max_pool(activations, pool_size))
                yield pa.record_batch(columns)

    schema = f"{schema_string(df, [key])}, filter_no int, mean_activation double"
    schema += ", pooled array<int>" if pool_size else ""
    return df.select(key, "pixels").mapInArrow(apply_kernels, schema)


def mask_by_saliency(
    pixels: Column, saliency: Column, fill_value: Column, threshold: float
) -> Column:
    """Keep pixels whose saliency exceeds `threshold` and replace the rest with `fill_value`."""
    return F.zip_with(
        pixels,
        saliency,
        lambda pixel, score: F.when(score > threshold, pixel).otherwise(fill_value),
    )
