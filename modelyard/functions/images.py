"""Column expressions for greyscale images stored as row-major arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.arrays import positions

MAX_PIXEL_VALUE = 255


def has_no_null_pixels(pixels: Column) -> Column:
    """Check that no pixel is null."""
    # With no match, array_contains returns null if any element is null. The forall fallback is
    # only needed when a pixel equals -1.
    has_sentinel = F.array_contains(pixels, -1)
    return F.when(has_sentinel, F.forall(pixels, F.isnotnull)).otherwise(
        has_sentinel.isNotNull()
    )


def is_valid_image(pixels: Column, height: Column, width: Column) -> Column:
    """Check for positive dimensions and `height` x `width` non-null pixels. Never returns null."""
    is_complete = (F.size(pixels) == height.cast("long") * width) & has_no_null_pixels(
        pixels
    )
    return F.coalesce((height > 0) & (width > 0) & is_complete, F.lit(False))


def resize(pixels: Column, height: Column, width: Column, size: int) -> Column:
    """Resize bilinearly to `size` x `size`, with half-pixel centres and clamped edges."""

    def to_source_coord(index: Column, length: Column) -> Column:
        centre = (index + 0.5) * length / size - 0.5
        return F.least(F.greatest(centre, F.lit(0.0)), length - 1)

    def lerp(start: Column, end: Column, coord: Column) -> Column:
        return start + (end - start) * (coord % 1)

    def sample(row: Column, column: Column) -> Column:
        def interpolate_row(row_index: Column) -> Column:
            indices = (
                (row_index * width + fn(column)).cast("int") for fn in (F.floor, F.ceil)
            )
            return lerp(*(F.get(pixels, i).cast("double") for i in indices), column)

        return lerp(interpolate_row(F.floor(row)), interpolate_row(F.ceil(row)), row)

    rows = F.transform(positions(size), lambda i: to_source_coord(i, height))
    columns = F.transform(positions(size), lambda i: to_source_coord(i, width))
    return F.flatten(
        F.transform(rows, lambda r: F.transform(columns, lambda c: sample(r, c)))
    )
