"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.llm.kernels import text_slices
from modelyard.session import limit_arrow_batch_size
from modelyard.session import settle as settle

# Bytes of text a task processes at a time. Kernels need tens of bytes of memory per input byte.
SLICE_BYTES = 1 << 20

Kernel = Callable[..., Sequence]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, NumPy arrays or Arrow arrays to a record batch with the given schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain sequences of columns."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def _apply_in_slices(
    kernel: Kernel, columns: Sequence[pa.Array], slice_bytes: int
) -> Iterator[Sequence]:
    for row_slice in text_slices(columns[0], slice_bytes):
        yield kernel(*(column[row_slice] for column in columns))


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply `kernel` to `df` in slices and return its output. The first column must be text."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield from _apply_in_slices(kernel, batch.columns, slice_bytes)

    return map_batches(df, process_partition, schema)


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_outputs(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    inputs: Sequence[Column],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that `kernel` computes from slices of `inputs`. The first input must be text.

    Existing columns with the same names are replaced. Only the inputs are sent to Python.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _apply_in_slices(kernel, batch.flatten(), slice_bytes):
                yield to_record_batch(columns, arrow_schema).to_struct_array()

    input_struct = F.struct(
        *(value.alias(f"input{n}") for n, value in enumerate(inputs))
    )
    # Use a generator so the UDF runs once; a downstream filter would re-evaluate a projection.
    outputs = F.inline(F.array(apply_kernel(input_struct)))
    return df.select(*map(column, df.drop(*output_schema.names).columns), outputs)


def pack_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct so they cannot collide with `temp_columns`."""
    row = F.struct(*map(column, df.columns)).alias("row")
    return df.select(row, *(value.alias(name) for name, value in temp_columns.items()))


def unpack_row(df: DataFrame, **outputs: Column) -> DataFrame:
    """Unpack the `row` struct and add `outputs`, replacing columns with the same names."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in outputs
    ]
    passthrough = (F.col("row")[name].alias(name) for name in names)
    return df.select(
        *passthrough, *(value.alias(name) for name, value in outputs.items())
    )
