"""Helpers for Spark session setup, checkpointing and repartitioning small scans."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from urllib.parse import urlsplit

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum size of an Arrow batch sent to Python, unless the session sets its own limit.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def build_session(
    app_name: str = "modelyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit.

    Spark defaults to 64 MiB, and several copies of each batch are held outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def shared_folder(spark: SparkSession) -> str:
    """Return this session's directory under `spark.checkpoint.dir`, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlsplit(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="modelyard-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and clean up its shuffle files.

    Spark otherwise keeps them until the next garbage collection, so a multi-step job would need
    disk space for all its steps at once. DataFrames have no public API for this cleanup, so it is
    skipped when the internal API is unavailable; the result is the same either way.
    """
    checkpointed_df = materialize(df)
    with suppress(AttributeError, Py4JError):
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Ask Spark's cleaner to delete `materialize` checkpoints that will not be read again.

    As with `settle`, this only triggers cleanup earlier than garbage collection would.
    """
    for df in checkpoints:
        with suppress(AttributeError, Py4JError):
            cleaner = df.sparkSession._jsc.sc().cleaner().get()
            cleaner.doCleanCheckpoint(df._jdf.logicalPlan().rdd().id())


@contextmanager
def fixed_plans(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution for a loop that manages its own partitioning.

    Each action then runs as a single job, and checkpointed and cached DataFrames keep their
    partitioning.
    """
    conf_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, False)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to avoid idle cores; return results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores by the ID in its first column.

    A scan that already has more partitions than there are cores is not shuffled.
    """
    parallelism = get_parallelism(df.sparkSession)
    is_small = df.rdd.getNumPartitions() <= parallelism
    return df.repartition(parallelism, df.columns[0]) if is_small else df
