"""Read directories of image files into rows of greyscale pixels.

Basic BMP and PNG variants are decoded in the task that reads them. Any other file with an image
signature falls back to Spark's decoder, after being copied to a name that Spark does not skip.
"""

import secrets
import struct
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.session import shared_folder
from modelyard.sources.listing import map_files, resolve_arrow_path

# RGB weights for greyscale conversion (ITU-R BT.601).
LUMA = (0.299, 0.587, 0.114)

# Magic bytes that identify each image format.
SIGNATURES = {"bmp": b"BM", "png": b"\x89PNG", "jpeg": b"\xff\xd8\xff", "gif": b"GIF8"}

# Channel count per PNG colour type: greyscale, RGB, palette, greyscale with alpha, and RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PNG_PALETTE = 3


def _to_greyscale(pixels: np.ndarray) -> np.ndarray:
    """Convert pixels whose leading channels are either RGB or grey to greyscale values."""
    is_colour = pixels.shape[-1] >= 3
    return (np.rint(pixels[..., :3] @ LUMA) if is_colour else pixels[..., 0]).astype(
        np.int32
    )


def _decode_plain_bmp(content: bytes) -> np.ndarray | None:
    offset, header_size, width, height, bit_depth, compression = struct.unpack_from(
        "<IIii2xHI", content, 10
    )
    if header_size < 40 or compression or bit_depth not in (8, 24, 32) or width < 1:
        return None
    row_bytes = width * bit_depth // 8
    rows = np.ndarray(
        (abs(height), row_bytes + -row_bytes % 4), np.uint8, content, offset
    )
    pixels = rows[:: -1 if height > 0 else 1, :row_bytes].reshape(
        abs(height), width, bit_depth // 8
    )
    if bit_depth > 8:
        return _to_greyscale(pixels[..., 2::-1])
    palette = np.frombuffer(content[14 + header_size : offset], np.uint8).reshape(-1, 4)
    return _to_greyscale(palette[:, 2::-1])[pixels[..., 0]]


def _unfilter(filter_types: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse PNG scanline filtering.

    Filters depend only on pixels to the left and above, so each anti-diagonal is vectorized.
    """
    height, width, _ = residuals.shape
    image = np.pad(residuals.astype(np.int16), ((1, 0), (1, 0), (0, 0)))
    for diagonal in range(height + width - 1 if filter_types.any() else 0):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, up_left = neighbours = np.array(
            [image[y + 1, x], image[y, x + 1], image[y, x]]
        )
        paeth = np.choose(
            np.abs(left + up - up_left - neighbours).argmin(axis=0), neighbours
        )
        predictor = np.choose(
            filter_types[y, None], [0, left, up, (left + up) // 2, paeth]
        )
        image[y + 1, x + 1] = (image[y + 1, x + 1] + predictor) & 0xFF
    return image[1:, 1:]


def _decode_plain_png(content: bytes) -> np.ndarray | None:
    width, height, bit_depth, colour_type, interlaced = struct.unpack_from(
        ">IIBB2xB", content, 16
    )
    if bit_depth != 8 or interlaced:
        return None
    chunks, offset = {}, 8
    while b"IEND" not in chunks:
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks.setdefault(chunk_type, bytearray()).extend(
            content[offset + 8 : offset + 8 + size]
        )
        offset += size + 12
    shape = height, 1 + width * PNG_CHANNELS[colour_type]
    decompressed = zlib.decompressobj().decompress(chunks[b"IDAT"], shape[0] * shape[1])
    scanlines = np.frombuffer(decompressed, np.uint8).reshape(shape)
    pixels = _unfilter(scanlines[:, 0], scanlines[:, 1:].reshape(height, width, -1))
    if colour_type != PNG_PALETTE:
        return _to_greyscale(pixels)
    return _to_greyscale(np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3))[
        pixels[..., 0]
    ]


def decode_plain(image_format: str, content: bytes) -> np.ndarray | None:
    """Decode a BMP or PNG with 8-bit channels to greyscale; None if unsupported or malformed."""
    try:
        pixels = {"bmp": _decode_plain_bmp, "png": _decode_plain_png}[image_format](
            content
        )
    except (
        LookupError,
        OverflowError,
        TypeError,
        ValueError,
        struct.error,
        zlib.error,
    ):
        return None
    return pixels if pixels is not None and pixels.size else None


def _read_image(copies: str, content: bytes) -> dict:
    image_format = next(
        (fmt for fmt, magic in SIGNATURES.items() if content.startswith(magic)), None
    )
    if image_format is None:
        return {}
    if (pixels := decode_plain(image_format, content)) is not None:
        return dict(
            format=image_format,
            height=len(pixels),
            width=pixels.shape[1],
            pixels=pixels.ravel(),
        )
    # Use a unique name so that another task attempt cannot overwrite the successful attempt's copy.
    (fs, staging_dir), file_name = resolve_arrow_path(copies), secrets.token_hex(16)
    fs.create_dir(staging_dir)
    with fs.open_output_stream(f"{staging_dir}/{file_name}") as stream:
        stream.write(content)
    return {"format": image_format, "copy": file_name}


def read_image_folders(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each file's `path`, image `format`, dimensions and greyscale `pixels`.

    The image columns depend only on file content and are all null for empty or non-image files.
    """

    @F.arrow_udf("array<int>")
    def greyscale_udf(contents: pa.Array, channel_counts: pa.Array) -> pa.Array:
        images = zip(contents.to_pylist(), channel_counts.to_pylist())
        pixels = (
            np.frombuffer(data, np.uint8).reshape(-1, count) for data, count in images
        )
        return pa.array(
            [_to_greyscale(values[:, 2::-1]) for values in pixels], pa.list_(pa.int32())
        )

    staging_dir = f"{shared_folder(spark)}/images/{secrets.token_hex(8)}"
    schema = "format string, height int, width int, pixels array<int>, copy string"
    files = map_files(spark, path, partial(_read_image, staging_dir), schema)
    processed_df = files.filter("copy is null").drop("copy")
    staged_df = files.filter("copy is not null")
    if staged_df.isEmpty():
        return processed_df
    decoded_df = (
        spark.read.format("image").option("dropInvalid", True).load(staging_dir)
    )
    decoded_df = decoded_df.select(
        F.col("_metadata.file_name").alias("copy"),
        "image.height",
        "image.width",
        greyscale_udf("image.data", "image.nChannels").alias("pixels"),
    )
    fallback_df = staged_df.select("path", "format", "copy").join(
        decoded_df.hint("merge"), "copy", "left"
    )
    fallback_df = fallback_df.withColumn(
        "format", F.when(F.isnotnull("height"), F.col("format"))
    )
    return processed_df.unionByName(fallback_df.drop("copy"))
