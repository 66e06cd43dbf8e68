"""Tests for recursive file listing and image decoding."""

import struct
import zlib

import numpy as np
import pytest

from modelyard.plans.images.loading import load_image_folders
from modelyard.sources.images import LUMA, decode_plain
from modelyard.sources.listing import list_files, map_files

RGB_PIXELS = np.random.default_rng(0).integers(0, 256, (10, 7, 3))
GREYSCALE_PIXELS = np.rint(RGB_PIXELS @ LUMA).astype(int)


def encode_png(pixels, colour_type, palette=b""):
    """Encode pixels as a PNG, cycling through the five scanline filters."""
    padded = np.pad(pixels, ((1, 0), (1, 0), (0, 0))).tolist()
    data = bytearray()
    for y, row in enumerate(pixels):
        data.append(y % 5)
        for (x, c), value in np.ndenumerate(row):
            left, up, upper_left = neighbours = (
                padded[y + 1][x][c],
                padded[y][x + 1][c],
                padded[y][x][c],
            )
            paeth = min(
                neighbours,
                key=lambda neighbour: abs(left + up - upper_left - neighbour),
            )
            data.append((value - [0, left, up, (left + up) // 2, paeth][y % 5]) % 256)
    header = b"IHDR" + struct.pack(
        ">IIBB3x", pixels.shape[1], len(pixels), 8, colour_type
    )
    compressed = zlib.compress(data)
    palette_chunks = [b"PLTE" + palette] if palette else []
    chunks = (
        header,
        *palette_chunks,
        b"IDAT" + compressed[:9],
        b"IDAT" + compressed[9:],
        b"IEND",
    )
    framed = (
        struct.pack(f">I{len(c)}sI", len(c) - 4, c, zlib.crc32(c)) for c in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def encode_with_java(spark, image_format, image_type):
    """Encode `RGB_PIXELS` with Java ImageIO; `image_type` 1 is RGB and 12 is black and white."""
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(7, 10, image_type)
    sink = jvm.java.io
    for (y, x), packed_rgb in np.ndenumerate(RGB_PIXELS @ [1 << 16, 1 << 8, 1]):
        image.setRGB(x, y, int(packed_rgb))
    assert jvm.javax.imageio.ImageIO.write(
        image, image_format, sink := sink.ByteArrayOutputStream()
    )
    return bytes(sink.toByteArray())


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_every_png_filter_and_colour_type_is_decoded():
    alpha = np.full((10, 7, 1), 9)
    indexes = np.arange(70).reshape(10, 7, 1)
    for content in (
        encode_png(GREYSCALE_PIXELS[..., None], 0),
        encode_png(RGB_PIXELS, 2),
        encode_png(indexes, 3, RGB_PIXELS.astype(np.uint8).tobytes()),
        encode_png(np.dstack([GREYSCALE_PIXELS, alpha]), 4),
        encode_png(np.dstack([RGB_PIXELS, alpha]), 6),
    ):
        np.testing.assert_array_equal(decode_plain("png", content), GREYSCALE_PIXELS)


@pytest.mark.parametrize("kind", ["bmp", "png"])
def test_decodes_java_encoded_files_and_does_not_raise_on_corruption(spark, kind):
    content = encode_with_java(spark, kind, 1)
    np.testing.assert_array_equal(decode_plain(kind, content), GREYSCALE_PIXELS)
    # Deliberately truncate and corrupt the file.
    for offset in range(len(content) - 4):
        assert decode_plain(kind, content[:offset]) is None
        for byte in (b"\0", b"\xff"):
            decode_plain(kind, content[:offset] + byte + content[offset + 1 :])


def test_every_file_is_listed_and_read_once(spark, tmp_path):
    files = {
        "_a": b"1",
        ".b": b"22",
        "empty": b"",
        "_x/.y/z 1+%20é#?:*.gz": b"333",
        "d/e": b"4",
    }
    folder = write_files(tmp_path / "in put", files)
    read_count = spark.sparkContext.accumulator(0)
    (tmp_path / "in put" / "nothing").mkdir()
    assert dict(list_files(spark, folder).collect()) == {
        n: len(c) for n, c in files.items()
    }

    def record_read(content):
        read_count.add(1)
        return {"content": content}

    files_df = map_files(spark, folder, record_read, "content binary")
    assert (
        dict(files_df.collect()) == files and files_df.count() == read_count.value == 5
    )
    assert load_image_folders(spark, f"{folder}/nothing").collect() == []
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{folder}/missing")


def test_loads_one_row_per_file_including_hidden_empty_and_invalid(
    spark, tmp_path, store
):
    plain_files = dict.fromkeys(
        ["a/_DSC0001.png", "a/.kept.png", "_b/wrong.bmp"], encode_png(RGB_PIXELS, 2)
    )
    java_encoded = {
        f"_{image_format}": encode_with_java(spark, image_format, 1)
        for image_format in ("jpeg", "gif")
    }
    java_encoded["_png"] = encode_with_java(spark, "png", 12)
    invalid_files = {
        "a/empty.png": b"",
        "a/cut.png": encode_png(RGB_PIXELS, 2)[:60],
        "BMW.txt": b"BMW dealers",
    }
    folder = write_files(tmp_path / "in", plain_files | java_encoded | invalid_files)
    load_image_folders(spark, folder, store.root)
    rows = {row.path: row for row in store.read_table("image_files").collect()}
    assert sorted(row.file_id for row in rows.values()) == list(range(9))
    assert all(
        rows[name].pixels == GREYSCALE_PIXELS.ravel().tolist() for name in plain_files
    )
    for name, row in ((name, rows[name]) for name in java_encoded):
        assert (row.format, row.height, row.width, len(row.pixels)) == (
            name[1:],
            10,
            7,
            70,
        )
    assert rows["_gif"].pixels == GREYSCALE_PIXELS.ravel().tolist()
    assert {row.path for row in store.read_table("quarantine").collect()} == set(
        invalid_files
    )
