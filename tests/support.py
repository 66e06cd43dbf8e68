"""Helpers for building small input folders and comparing tables."""

import csv
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.limits import BROADCAST_BYTES, GROUP_ROWS, HOT_KEY_BYTES, TILE_ROWS
from modelyard.sources.store import Store
from modelyard.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables as Parquet and return the folder. Row values must be in schema order."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def _assert_same_column(name: str, actual, expected, tolerance: float) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        tolerance = max(tolerance, 1e-6) if actual.type == pa.float32() else tolerance
        np.testing.assert_allclose(actual, expected, tolerance, tolerance, err_msg=name)
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Compare DataFrames or Arrow tables by column names, types and values, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    unsortable_checks = (pa.types.is_floating, pa.types.is_nested)
    sort_keys = [
        (f.name, "ascending")
        for f in actual.schema
        if not any(check(f.type) for check in unsortable_checks)
    ]
    actual, expected = (
        table.sort_by(sort_keys) if sort_keys else table for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], tolerance)


@contextmanager
def limits(
    spark: SparkSession,
    group_rows: int | None = None,
    broadcast_bytes: int | None = None,
    tile_rows: int | None = None,
    hot_key_bytes: int | None = None,
) -> Iterator[None]:
    """Temporarily override limits so small inputs use large-input plans and multiple partitions."""
    overrides = {
        GROUP_ROWS: group_rows,
        BROADCAST_BYTES: broadcast_bytes,
        TILE_ROWS: tile_rows,
        HOT_KEY_BYTES: hot_key_bytes,
    }
    settings = {
        limit.setting: value for limit, value in overrides.items() if value is not None
    }
    settings["spark.sql.adaptive.coalescePartitions.enabled"] = False
    settings["spark.sql.autoBroadcastJoinThreshold"] = -1
    for setting, value in settings.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting in settings:
            spark.conf.unset(setting)


def read_csv_lines(store: Store, name: str) -> list[str]:
    """Return the lines of an output's CSV part files in name order, with a single header."""
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(store.current(name)).rglob("*.csv"))
    ]
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def read_csv_rows(store: Store, name: str) -> list[list[str]]:
    return list(csv.reader(read_csv_lines(store, name)))
