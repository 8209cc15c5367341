"""SparkSession setup, the shared working directory, and helpers for running Spark actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("paylens").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="paylens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def short_lived(rows: DataFrame) -> Iterator[RDD]:
    """Yield ``rows`` as an RDD and clean up its shuffle files when the ``with`` block completes.

    Spark only removes shuffle files after garbage collection, so large shuffles in a loop can exhaust disk space.
    """
    rdd = rows.rdd
    yield rdd
    rdd.cleanShuffleDependencies(blocking=True)


class WorkFolder:
    """A temporary directory for intermediate tables, created under the shared directory. It is deleted recursively
    when the session's process exits or, if used as a context manager, at the end of the ``with`` block.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._path = new_temp_path(spark, label)
        self._numbers = count()
        self._own = spark._jvm.org.apache.hadoop.fs.Path(self._path)
        self._system = self._own.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(self._own)
        self._system.deleteOnExit(self._own)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._own, True)

    def write(self, rows: DataFrame) -> DataFrame:
        path = f"{self._path}/{next(self._numbers)}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialise_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared directory for the lifetime of the session.

    Unlike a checkpoint, this supports column pruning and resets the optimizer's size estimate. Each join multiplies
    that estimate, so after a few iterations query planning would otherwise take longer than execution.
    """
    return WorkFolder(rows.sparkSession, label).write(rows)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(
    spark: SparkSession, rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return the number of tasks: one per core, adjusted to target the given range of rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / min_rows_per_task)
    )
    return max(1, parallelism, math.ceil(rows / max_rows_per_task))


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism, partition_key) if is_small else df


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
