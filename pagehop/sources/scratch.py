"""Working storage in the shared folder named by ``spark.checkpoint.dir``.

Everything a job sets aside goes there, so it outlives any executor.
"""

import atexit
import gc
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from pagehop.session import session_settings
from pagehop.sources.filesystem import remove_folder
from pagehop.sources.parts import get_partition_columns

Arguments = ParamSpec("Arguments")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Delete a query's shuffle files as soon as it ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Minimum interval between the driver GC runs that clean up after iterative jobs.
SECONDS_BETWEEN_SWEEPS = 15

_last_sweep = time.monotonic()

# Paths of the tables written in this thread's innermost temporary_tables block.
_temporary_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("temporary")


def shared_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory, which is also its checkpoint directory.

    If none is configured, a local session uses a temporary directory that is deleted on exit.
    A cluster must configure one, because executors cannot access each other's disks.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="pagehop-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession, label: str = "table") -> str:
    """Return a new scratch path, deleted by the enclosing :func:`temporary_tables` block if any."""
    path = scratch_path(spark, label)
    _temporary_paths.get([]).append((spark, path))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the scratch directory and read it back.

    Unlike a checkpoint, this gives downstream steps column pruning and accurate size statistics.
    """
    path = temporary_path(rows.sparkSession)
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, partitionBy=get_partition_columns(rows) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def bucketed_table(rows: DataFrame, key: str, n_buckets: int) -> Iterator[DataFrame]:
    """Yield a temporary bucketed table, so that joins on ``key`` shuffle only the other side.

    Input already partitioned by ``key`` into ``n_buckets`` produces one file per bucket.
    """
    spark = rows.sparkSession
    table_name = f"pagehop_{uuid.uuid4().hex}"
    path = scratch_path(spark, "buckets")
    try:
        with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            writer = rows.write.bucketBy(n_buckets, key)
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        trigger_driver_gc(spark)
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        remove_folder(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an iteration's result and let Spark free the disk used by earlier iterations."""
    trigger_driver_gc(rows.sparkSession)
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        # The setting only applies to DataFrames created while it is active, hence the select.
        return rows.select("*").checkpoint()


def trigger_driver_gc(spark: SparkSession) -> None:
    """Trigger a rate-limited driver GC so that Spark deletes unreferenced shuffle files.

    Without memory pressure, the driver only runs GC on its own every 30 minutes.
    """
    global _last_sweep
    if time.monotonic() - _last_sweep >= SECONDS_BETWEEN_SWEEPS:
        gc.collect()
        spark._jvm.System.gc()
        _last_sweep = time.monotonic()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables that :func:`materialize` writes inside the block and delete them on exit."""
    paths: list[tuple[SparkSession, str]] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for spark, path in paths:
            remove_folder(spark, path)


def materialize_and_clean_up(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its result, unordered, and delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_paths = _temporary_paths.get([])
        with temporary_tables():
            result = materialize(job(*args, **kwargs))
            caller_paths.append(_temporary_paths.get().pop())
        return result

    return wrapper
