"""Tree aggregation of fixed-size NumPy arrays, the iterative estimators' only distributed step."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.session import get_parallelism, materialize

# Maximum number of partial sums merged at each node of the aggregation tree.
FAN_IN = 32

PartialSumFn = Callable[[Iterator[pa.RecordBatch], np.ndarray], np.ndarray]


def _sum_partials(parts: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(total.as_buffer()) for total in parts.sort_by("part")["total"]
    )


def _merge_partials(parts: pa.Table) -> pa.Table:
    return pa.table(
        {"part": parts["group"][:1], "total": [_sum_partials(parts).tobytes()]}
    )


@contextmanager
def shared(df: DataFrame, value: np.ndarray) -> Iterator:
    """Broadcast a fixed-size array and destroy the broadcast variable on exit."""
    broadcast_var = df.sparkSession.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@dataclass(frozen=True)
class Examples:
    """A dataset that is partitioned once and reused across iterations."""

    rows: DataFrame
    count: int
    partitions: int

    @classmethod
    def deal(cls, df: DataFrame, key: str, least: int, most: int) -> "Examples":
        """Repartition `df` by a unique `key`, targeting `least` to `most` rows per partition."""
        n_rows = df.count()
        parallelism = min(get_parallelism(df.sparkSession), math.ceil(n_rows / least))
        n_partitions = max(1, parallelism, math.ceil(n_rows / most))
        return cls(materialize(df.repartition(n_partitions, key)), n_rows, n_partitions)

    @classmethod
    def over(cls, df: DataFrame, least: int = 1) -> "Examples":
        """Coalesce a stored or materialized table to about `least` or more rows per partition."""
        n_rows = df.count()
        n_partitions = max(1, min(df.rdd.getNumPartitions(), math.ceil(n_rows / least)))
        return cls(df.coalesce(n_partitions), n_rows, n_partitions)

    def total(self, partial_sum_fn: PartialSumFn, params: np.ndarray) -> np.ndarray:
        """Sum `partial_sum_fn(batches, params)` over partitions, tree-reducing to a flat array."""
        if not self.count:
            return partial_sum_fn(iter(()), params)
        with shared(self.rows, params) as broadcast_var:

            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                total = np.asarray(
                    partial_sum_fn(batches, broadcast_var.value), dtype=np.float64
                )
                yield pa.record_batch({"total": [total.tobytes()]})

            partials_df = self.rows.mapInArrow(sum_partition, "total binary")
            partials_df = partials_df.select(
                F.spark_partition_id().cast("long").alias("part"), "total"
            )
            n_partials = self.partitions
            while n_partials > FAN_IN:
                groups = partials_df.withColumn(
                    "group", F.floor(F.col("part") / FAN_IN)
                ).groupBy("group")
                partials_df = groups.applyInArrow(_merge_partials, partials_df.schema)
                n_partials = math.ceil(n_partials / FAN_IN)
            return _sum_partials(partials_df.toArrow())
