"""Recursively list and read files on the executors.

Spark's built-in listing skips empty files and names starting with `_` or `.`, such as a camera's
`_DSC0001.png`, and collects the rest on the driver. This module builds the listing as a DataFrame,
one directory level at a time. Tasks access files through PyArrow, which supports local disks, HDFS
and the common object stores.
"""

import math
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.operators.columns import create_small_table, union_all
from modelyard.session import get_parallelism, materialize
from modelyard.sources.store import exists, qualify_path

# Target directories listed and bytes read per task, and the cost of opening a file in bytes.
TASK_FOLDERS = 1000
TASK_BYTES = 128 << 20
OPEN_BYTES = 64 << 10

# Flush buffered rows as a record batch once their input files exceed this many bytes.
BATCH_BYTES = 4 << 20


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified URI (see `qualify_path`)."""
    return FileSystem.from_uri(quote(uri, ":/@"))


def _deal(paths_df: DataFrame, n_paths: int, estimated_tasks: float) -> DataFrame:
    min_partitions = min(n_paths, get_parallelism(paths_df.sparkSession))
    return paths_df.repartition(
        max(1, min_partitions, math.ceil(estimated_tasks)), "path"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's relative `path` and `size`, including hidden and empty files."""
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    root_uri = qualify_path(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(root_uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            if entries := fs.get_file_info(
                FileSelector(f"{root}/{parent}".removesuffix("/"))
            ):
                names = (
                    e.base_name + "/" * (e.type == FileType.Directory) for e in entries
                )
                paths = [parent + name for name in names]
                yield pa.record_batch(
                    {"path": paths, "size": [e.size or 0 for e in entries]}
                )

    levels = []
    is_folder = F.col("path").endswith("/")
    folders = create_small_table(spark, [("",)], "path string")
    n_folders = 1
    while n_folders:
        partitioned_df = _deal(folders, n_folders, n_folders / TASK_FOLDERS)
        levels.append(
            materialize(
                partitioned_df.mapInArrow(list_folders, "path string, size long")
            )
        )
        n_folders = (folders := levels[-1].where(is_folder)).count()
    return union_all(levels).where(~is_folder)


def map_files(
    spark: SparkSession, folder: str, parse: Callable[[bytes], dict], schema: str
) -> DataFrame:
    """Return one row per file with its `path` and the `schema` fields extracted by `parse`.

    The result is materialized so that each file is read exactly once.
    """
    files_df = list_files(spark, folder)
    root_uri = qualify_path(spark, folder)
    output_schema = StructType.fromDDL(f"path string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), rows, buffered_bytes = resolve_arrow_path(root_uri), [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            content = b""
            if entry["size"]:
                with fs.open_input_stream(
                    f"{root}/{entry['path']}", compression=None
                ) as stream:
                    content = stream.read()
            rows.append(entry | parse(content))
            if (
                buffered_bytes := buffered_bytes + len(content) + OPEN_BYTES
            ) > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    n_files, total_bytes = files_df.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    partitioned_df = _deal(
        files_df, n_files, (total_bytes + n_files * OPEN_BYTES) / TASK_BYTES
    )
    return materialize(partitioned_df.mapInArrow(read_files, output_schema))
