"""Projection and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.numeric import finite_or_null


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Like `withColumn`, but prevents Catalyst from inlining the expression into later filters.

    Use it for expensive parsing whose result is both filtered on and returned.
    """
    return df.withColumn(name, F.explode_outer(F.array(expression)))


def cast_to_finite_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double; empty, unparseable and non-finite values become null."""
    return df.withColumns(
        {c: finite_or_null(F.col(c).try_cast("double")) for c in columns}
    )


def rebase_id(identifier: Column, first_id: int = 1) -> Column:
    """Convert ids starting at `first_id` to zero-based ids; ids below `first_id` become null."""
    return F.when(identifier >= first_id, identifier - first_id)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_splits(label: str, **splits: DataFrame) -> DataFrame:
    """Union the splits, storing each row's split name in `label`; missing columns become null."""
    labelled = (df.withColumn(label, F.lit(name)) for name, df in splits.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def schema_string(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a DDL schema string for the given columns."""
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as a training history."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)
