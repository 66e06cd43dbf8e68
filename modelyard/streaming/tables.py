"""Parquet sinks with exactly-once appends and upserts for micro-batches.

Each batch is stored under its batch id and is visible only once complete. Writes are idempotent:
a batch replayed after a failure overwrites its earlier output, so no row is lost or duplicated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import hash_bucket
from modelyard.operators.evaluation import get_latest_rows
from modelyard.sources.store import Store

BATCH = "batch-"
SNAPSHOT = "snapshot-"
BUCKET = "bucket"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, read as the union of all committed batches."""

    store: Store
    schema: str

    def append(self, batch_id: int, df: DataFrame) -> None:
        self.store.write_table(f"{BATCH}{batch_id}", df)

    def read(self) -> DataFrame:
        paths = (self.store.current(f"{BATCH}{n}") for n in self.store.numbers(BATCH))
        return self.store.spark.read.schema(self.schema).parquet(*filter(None, paths))


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key. Each batch writes only its changes.

    Reads return the row with the highest `version`, which defaults to the batch id. Rows are
    hash-partitioned into `buckets` on `bucket_by`, so key lookups scan only the matching buckets.
    Every `snapshot_every` batches, the changed buckets are compacted into a snapshot to bound
    read cost.
    """

    store: Store
    schema: str
    keys: Sequence[str]
    version: str = "_batch"
    snapshot_every: int = 32
    bucket_by: Sequence[str] = ()
    buckets: int = 1

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch's new and updated rows, and return a DataFrame that reads them back."""
        updates = df.withColumn("_batch", F.lit(batch_id).cast("long"))
        updates = self._write(f"{BATCH}{batch_id}", updates)
        if (batch_id + 1) % self.snapshot_every == 0:
            recent_ids = range(batch_id + 1 - self.snapshot_every, batch_id + 1)
            changed_buckets = {
                bucket for n in recent_ids for bucket in self._folders(f"{BATCH}{n}")
            }
            compacted = get_latest_rows(
                self._versions(changed_buckets), self.keys, self.version
            )
            self._write(f"{SNAPSHOT}{batch_id}", compacted)
        return updates

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by a semi join with `matching`."""
        if matching is None:
            df = self._versions(set(range(self.buckets)))
        else:
            df = self._versions(
                set(matching.agg(F.collect_set(self._bucket())).first()[0])
            )
            df = df.join(matching, matching.columns, "left_semi").select(*df.columns)
        return get_latest_rows(df, self.keys, self.version).drop("_batch")

    def _bucket(self) -> Column:
        return hash_bucket(self.buckets, *self.bucket_by or self.keys)

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        bucketed = df.withColumn(BUCKET, self._bucket())
        if self.buckets > 1:
            bucketed = bucketed.hint("rebalance", BUCKET)
        return self.store.write_table(name, bucketed, [BUCKET]).drop(BUCKET)

    def _folders(self, name: str) -> dict[int, str]:
        """Map each bucket in a committed batch or snapshot to its partition directory."""
        root = self.store.current(name)
        bucket_ids = Store(self.store.spark, root).numbers(f"{BUCKET}=") if root else []
        return {bucket: f"{root}/{BUCKET}={bucket}" for bucket in bucket_ids}

    def _versions(self, buckets: set[int]) -> DataFrame:
        """Read the latest snapshot of each given bucket, plus its rows from later batches."""
        snapshot_ids = reversed(self.store.numbers(SNAPSHOT))
        latest_id = next(
            (n for n in snapshot_ids if self.store.has(f"{SNAPSHOT}{n}")), -1
        )
        deltas = (
            self._folders(f"{BATCH}{n}")
            for n in self.store.numbers(BATCH)
            if n > latest_id
        )
        paths = [
            bucket_paths[bucket]
            for bucket_paths in deltas
            for bucket in buckets & bucket_paths.keys()
        ]
        for snapshot_id in (latest_id, *snapshot_ids):
            bucket_paths = self._folders(f"{SNAPSHOT}{snapshot_id}")
            paths += [bucket_paths[bucket] for bucket in buckets & bucket_paths.keys()]
            if not (buckets := buckets - bucket_paths.keys()):
                break
        return self.store.spark.read.schema(f"{self.schema}, _batch bigint").parquet(
            *paths
        )


def run_stream(
    stream: DataFrame,
    store: Store,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Call `on_batch` with new or updated rows, resuming from the store's `progress` checkpoint.

    Returns once all available files are processed. With a trigger `interval` such as "1 minute",
    it keeps polling instead.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    writer.option(
        "checkpointLocation", f"{store.root}/progress"
    ).start().awaitTermination()
