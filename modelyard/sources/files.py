"""Readers for raw input files and a writer for sorted CSV output."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.operators.columns import union_splits
from modelyard.operators.ranking import BLOCK_COLUMN, number_rows_across_blocks
from modelyard.session import materialize
from modelyard.sources.store import Store, exists

# Quotes inside a quoted field are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _cast_fields(fields: Mapping[str, Column], schema: str, path: str) -> list[Column]:
    """Cast string fields to the types in `schema`; unparseable values become null."""
    expected = StructType.fromDDL(schema)
    if missing := [name for name in expected.names if name not in fields]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    return [
        fields[field.name].try_cast(field.dataType).alias(field.name)
        for field in expected
    ]


def read_csv_table(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read the `schema` columns from CSV files, matching by header name rather than position.

    An unquoted empty field is null, and a quoted one is the empty string. With `multiline`, quoted
    fields may contain line breaks, but files are no longer splittable across tasks.
    """
    options = {
        **CSV_DIALECT,
        "enforceSchema": False,
        "nullValue": "\0",
        "multiLine": multiline,
    }
    df = spark.read.options(**options).csv(path)
    return df.select(
        _cast_fields({name: df[f"`{name}`"] for name in df.columns}, schema, path)
    )


def read_delimited(
    spark: SparkSession, path: str, schema: str, separator: str
) -> DataFrame:
    """Read the `schema` columns from unquoted delimited files, matching by header name.

    Each row keeps its raw `line`; `complete` is true if its field count matches the header's.
    """
    lines = spark.read.text(path).toDF("line")
    first_row = lines.first()
    header = (
        first_row.line
        if first_row
        else separator.join(StructType.fromDDL(schema).names)
    )
    column_names = header.split(separator)
    tokens = F.split("line", re.escape(separator))
    fields = {
        name: F.nullif(F.get(tokens, i), F.lit(""))
        for i, name in enumerate(column_names)
    }
    is_complete = (F.size(tokens) == len(column_names)).alias("complete")
    return lines.filter(lines.line != header).select(
        *_cast_fields(fields, schema, path), is_complete, "line"
    )


def union_in_file_order(scans: Mapping[str, DataFrame], id_col: str) -> DataFrame:
    """Union raw file scans, tagging each with its `split` and numbering rows from 0 in file order.

    Files within a directory are ordered by name. The rows are not shuffled.
    """
    block_key = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    split_dfs = {
        split: scan.withColumn(BLOCK_COLUMN, F.struct(F.lit(split_index), *block_key))
        for split_index, (split, scan) in enumerate(scans.items())
    }
    df = union_splits("split", **split_dfs).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    return number_rows_across_blocks(materialize(df), id_col, start=0)


def find_existing_files(
    spark: SparkSession, folder: str, **file_names: str
) -> dict[str, str]:
    """Return the paths of the given files that exist in `folder`, raising if none do."""
    paths = {key: f"{folder}/{name}" for key, name in file_names.items()}
    if existing_paths := {
        key: path for key, path in paths.items() if exists(spark, path)
    }:
        return existing_paths
    raise FileNotFoundError(f"{folder} holds none of {', '.join(file_names.values())}")


def write_sorted_csv(
    store: Store,
    name: str,
    df: DataFrame,
    header_to_column: Mapping[str, str],
    order_by: Sequence[str],
    quote_all: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write `df` as CSV sorted by `order_by`, selecting and renaming by `header_to_column`.

    A small result is written as one file. A large one is split into several, each with a header,
    whose file names sort in row order. Each `partition_by` value gets its own directory.
    """
    columns = (
        F.col(column).alias(header) for header, column in header_to_column.items()
    )
    sorted_df = df.orderBy(*partition_by, *order_by).select(*partition_by, *columns)
    options = {**CSV_DIALECT, "quoteAll": quote_all, "emptyValue": ""}
    sorted_df.write.partitionBy(*partition_by).options(**options).csv(
        store.next_folder(name)
    )
