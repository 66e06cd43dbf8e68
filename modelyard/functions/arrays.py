"""Array expressions for validation, encoding and small-vector arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.numeric import is_finite


def has_no_nulls(values: Column) -> Column:
    return F.forall(values, lambda value: value.isNotNull())


def is_finite_vector(values: Column, width: Column | int) -> Column:
    """Check that the array has exactly `width` values, all finite. Never returns null."""
    return F.coalesce(
        (F.size(values) == width) & F.forall(values, is_finite), F.lit(False)
    )


def positions(count: Column | int) -> Column:
    """Return the indices 0 to `count` - 1. Unlike `sequence`, the array is empty for a count of 0."""
    return F.slice(F.sequence(F.lit(0), F.lit(count)), 1, count)


def zeros(width: int, element_type: str = "double") -> Column:
    return F.array_repeat(F.lit(0).cast(element_type), width)


def assemble_features(cols: Sequence[Column | str]) -> Column:
    """Combine scalar columns into a feature vector."""
    return F.array(*cols).cast("array<double>")


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def root_mean_square(values: Column) -> Column:
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return F.sqrt(sum_of_squares / F.size(values))


def one_hot(index: Column, width: int) -> Column:
    """One-hot encode an index in [0, `width`). Null and out-of-range indices give all zeros."""
    return F.transform(positions(width), lambda i: i.eqNullSafe(index).cast("int"))


def indicators(values: Column, vocabulary: Column) -> Column:
    """Multi-hot encode `values`: 1 for each vocabulary entry that is present, otherwise 0."""
    return F.transform(
        vocabulary, lambda entry: F.array_contains(values, entry).cast("int")
    )


def argmax_class(scores: Column) -> Column:
    """Return the zero-based index of the highest score, breaking ties by lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def take_last(values: Column, length: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - length + 1, F.lit(1)), length)


def pad_sequence(values: Column, length: int) -> Column:
    """Return the last `length` values, left-padded with zeros."""
    return F.slice(F.concat(zeros(length, "long"), values), -length, length)


def collect_dense_array(index_col: str, value_col: str, size: int) -> Column:
    """Aggregate up to `size` rows with distinct indices into a dense array, filling gaps with 0."""
    value_by_index = F.map_from_entries(F.collect_list(F.struct(index_col, value_col)))
    return F.transform(
        positions(size), lambda i: F.coalesce(value_by_index[i], F.lit(0))
    )
