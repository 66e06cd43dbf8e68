"""Helpers for applying NumPy functions to bounded-size groups of rows.

These workloads are compute-intensive, so partition counts are set explicitly. Otherwise adaptive
query execution, which sizes partitions by bytes, would coalesce them into a few tasks.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.session import get_parallelism, settle

# Blocks per core in each wave (batch of blocks), increased as needed to stay within `MOST_WAVES`.
WAVE_BLOCKS_PER_CORE, MOST_WAVES = 1, 24


def _task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the larger of `tasks_per_core` * cores and the configured shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, tasks_per_core * get_parallelism(spark))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks_per_core: int = 1
) -> DataFrame:
    """Hash-partition by `keys` into enough partitions to use every core."""
    return df.repartition(_task_count(df.sparkSession, tasks_per_core), *keys)


def repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Assign `block` ids (0 to `num_blocks` - 1) to partitions round-robin rather than by hash."""
    return df.repartitionById(min(num_blocks, _task_count(df.sparkSession)), "block")


def reuse_freed_memory() -> None:
    """Make a worker retain freed array memory to avoid repeated page faults.

    The C allocator bases its threshold for releasing memory on the largest block freed so far.
    """
    np.empty(16 << 20, np.uint8)


def make_schema_caster(schema: str) -> Callable[[pa.Table | None], pa.Table]:
    """Return a function that selects and casts an Arrow table's columns to match `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def cast_to_schema(table: pa.Table | None) -> pa.Table:
        return (
            table.select(arrow_schema.names).cast(arrow_schema)
            if table
            else arrow_schema.empty_table()
        )

    return cast_to_schema


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table | None],
    schema: str,
    tasks_per_core: int = 1,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table."""
    cast_to_schema = make_schema_caster(schema)
    grouped = repartition_by_keys(df, keys, tasks_per_core).groupBy(*keys)
    return grouped.applyInArrow(lambda table: cast_to_schema(func(table)), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    num_blocks: int | None = None,
) -> DataFrame:
    """Cogroup `left` and `right` and apply `func` for each key present on both sides.

    If `block` is the only key, pass `num_blocks` to distribute blocks evenly across partitions.
    """
    cast_to_schema = make_schema_caster(schema)

    def group_by_keys(df: DataFrame):
        # New attribute ids avoid ambiguous columns when both sides derive from the same table.
        df = df.toDF(*df.columns)
        return (
            repartition_by_block(df, num_blocks)
            if num_blocks
            else repartition_by_keys(df, keys, 2)
        ).groupBy(*keys)

    cogrouped = group_by_keys(left).cogroup(group_by_keys(right))
    return cogrouped.applyInArrow(
        lambda a, b: cast_to_schema(func(a, b) if a and b else None), schema
    )


def map_blocks(
    main_input: DataFrame,
    side_input: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table | None],
    schema: str,
    num_blocks: int,
    in_place: bool = False,
) -> DataFrame:
    """Apply `func` to each `block` of `main_input` and its `side_input` rows, one block per task.

    Set `in_place` to skip shuffling `main_input` if it was already partitioned this way and
    materialized under `fixed_plans`.
    """
    cast_to_schema = make_schema_caster(schema)
    left, right = (
        df.toDF(*df.columns).repartitionById(num_blocks, "block")
        for df in (main_input, side_input)
    )
    cogrouped = (
        (main_input if in_place else left)
        .groupBy("block")
        .cogroup(right.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        lambda a, b: cast_to_schema(func(a, b) if a else None), schema
    )


def wave_size(spark: SparkSession, num_blocks: int) -> int:
    """Return the number of blocks to process in each wave."""
    return get_parallelism(spark) * max(
        WAVE_BLOCKS_PER_CORE,
        math.ceil(num_blocks / MOST_WAVES / get_parallelism(spark)),
    )


def map_blocks_in_waves(
    main_input: DataFrame,
    side_input: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table | None],
    schema: str,
    num_blocks: int,
) -> list[DataFrame]:
    """Run `map_blocks` on two stored tables in waves and return each wave's materialized result.

    Each `side_input` row is replicated to every block in its `needed_by` array. The replicas can be
    many times larger than both tables, so only one wave's replicas are on disk at a time.
    """
    blocks_per_wave = wave_size(main_input.sparkSession, num_blocks)
    # Every wave scans both tables, so coalesce to avoid a scan task for every block of all waves.
    main_input, side_input = main_input.coalesce(blocks_per_wave), side_input.coalesce(
        blocks_per_wave
    )
    replicated = side_input.withColumn("block", F.explode("needed_by")).drop(
        "needed_by"
    )

    def run_wave(start: int) -> DataFrame:
        count = min(blocks_per_wave, num_blocks - start)
        local_block = F.col("block") - start
        inputs = (
            df.where(local_block.between(0, count - 1))
            for df in (main_input, replicated)
        )
        inputs = (df.withColumn("block", local_block) for df in inputs)
        return settle(map_blocks(*inputs, func, schema, count))

    return [run_wave(start) for start in range(0, num_blocks, blocks_per_wave)]
