"""Versioned storage for job outputs: tables, models, reports and CSV exports.

Every write creates a new numbered version, `<root>/<name>/v000001-<token>`, which becomes current
as soon as Spark writes its `_SUCCESS` marker. A failed write therefore leaves the last successful
version current, and active readers never lose their files. The random token prevents collisions
between concurrent writers without locking. Nothing is deleted: old versions are left to the
storage's retention policy.
"""

import hashlib
import re
import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelyard.session import (
    run_concurrently,
    release_checkpoints,
    settle,
    shared_folder,
)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop file system and path for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def _list_folder(spark: SparkSession, folder: str) -> list:
    """Return the Hadoop file statuses in `folder`, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    return list(fs.listStatus(path)) if fs.exists(path) else []


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a hash that changes when a table in `data_dir` is added or replaced."""
    entries = sorted(
        f"{entry.getPath().toString()} {entry.getLen()} {entry.getModificationTime()}"
        for entry in _list_folder(spark, data_dir)
    )
    return hashlib.sha256("\n".join(entries).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Store:
    """Named, versioned outputs under one directory on any file system that Spark can write to.

    `pins` maps output names to fixed versions from `versions_of`, unaffected by later writes.
    """

    spark: SparkSession
    root: str
    pins: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        default_name: str,
    ) -> "Store":
        """Return the store at `output_dir`, or one keyed by the input in the shared directory."""
        if output_dir:
            return cls(spark, str(output_dir))
        fingerprint = _fingerprint(spark, str(data_dir))
        return cls(
            spark, f"{shared_folder(spark)}/outputs/{fingerprint}/{default_name}"
        )

    def child(self, name: str) -> "Store":
        return Store(self.spark, f"{self.root}/{name}")

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of entries named `<prefix><number>`."""
        names = (
            entry.getPath().getName() for entry in _list_folder(self.spark, self.root)
        )
        suffixes = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def current(self, name: str) -> str | None:
        """Return the path of the pinned version, else the latest complete version, else None."""
        if name in self.pins:
            return f"{self.root}/{name}/{self.pins[name]}"
        for _, folder in reversed(self._versions(name)):
            if exists(self.spark, f"{folder}/_SUCCESS"):
                return folder
        return None

    def versions_of(self, names: Sequence[str]) -> dict[str, str]:
        """Map each existing output to its current version, which stays valid if the root moves."""
        return {
            name: folder.rsplit("/", 1)[1]
            for name in names
            if (folder := self.current(name))
        }

    def has(self, name: str) -> bool:
        return self.current(name) is not None

    def read_table(self, name: str) -> DataFrame:
        folder = self.current(name)
        if folder is None:
            raise FileNotFoundError(f"{self.root} holds no table named {name}")
        return self.spark.read.parquet(folder)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a scan of it for downstream steps."""
        folder = self.next_folder(name)
        df.write.partitionBy(*partition_by).parquet(folder)
        saved_df = self.spark.read.schema(df.schema).parquet(folder)
        return saved_df.select(*df.columns) if partition_by else saved_df

    def write_tables(
        self, partition_by: Sequence[str] = (), **tables: DataFrame
    ) -> list[DataFrame]:
        """Write several independent tables concurrently with `write_table`."""
        writes = (
            partial(self.write_table, *table, partition_by) for table in tables.items()
        )
        return run_concurrently(self.spark, *writes)

    def fit_or_load(
        self, name: str, fit: Callable[[], DataFrame], refit: bool = False
    ) -> DataFrame:
        """Load a saved model table, or `fit` and save it if it is missing or `refit` is set."""
        if self.has(name) and not refit:
            return self.read_table(name)
        return self.write_table(name, fit())

    def next_folder(self, name: str) -> str:
        """Return a unique output path for the next version."""
        latest_version = max(
            (version for version, _ in self._versions(name)), default=0
        )
        return f"{self.root}/{name}/v{latest_version + 1:06d}-{secrets.token_hex(4)}"

    def _versions(self, name: str) -> list[tuple[int, str]]:
        """Return the number and path of every version, oldest first."""
        parent = f"{self.root}/{name}"
        names = (
            entry.getPath().getName() for entry in _list_folder(self.spark, parent)
        )
        matches = (re.fullmatch(r"v(\d+)(-\w+)?", entry) for entry in names)
        return sorted(
            (int(match[1]), f"{parent}/{match[0]}") for match in matches if match
        )


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Write `df` to the session's shared directory and return a scan of it.

    Use this instead of `materialize` for iterative self-joins. A checkpoint keeps its plan's size
    estimate, and each self-join squares it until query planning alone takes hours.
    """
    store = Store(df.sparkSession, f"{shared_folder(df.sparkSession)}/scratch")
    return store.write_table(secrets.token_hex(8), df)


def write_scratch_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Like `write_scratch_table`, but also clean up the shuffle files that a plain write leaves."""
    scratch_df = write_scratch_table(checkpointed_df := settle(df))
    release_checkpoints(checkpointed_df)
    return scratch_df
