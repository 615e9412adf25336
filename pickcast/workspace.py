"""Spark session setup and helpers for partitioning, broadcasting, caching and checkpointing."""

import os
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES = 4 << 20
MAX_BROADCAST_ROWS = 50_000
SCRATCH_DIR_ENV_VAR = "PICKCAST_SCRATCH_DIR"
# Parquet data expands to about 50x its file size when sorted and hashed.
TASK_BYTES = 4 << 20
_MAX_LOOKUP_FRACTION = 1 / 16
_MAX_PARTITIONS = 1 << 16
_MIN_PARTITION_BYTES = 1 << 19
_SMALL_FILE_BYTES = 64 << 20
# Spark falls back to an exabyte-scale estimate when a table has no size statistics.
_UNKNOWN_BYTES = 1 << 56
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_setting_locks: dict[str, AbstractContextManager] = {}


def start_session(name: str = "pickcast") -> SparkSession:
    """Return the active session, or create one with the master and resource settings from spark-submit."""
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", "false")
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    If neither is set, local mode falls back to ``$PICKCAST_SCRATCH_DIR``, then to a folder in the Spark SQL warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = (
            os.environ.get(SCRATCH_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/pickcast-scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if provided, otherwise a unique path under the shared folder."""
    return (
        str(chosen)
        if chosen
        else f"{get_shared_folder(spark)}/pickcast-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputation on reuse or executor loss.

    Upstream shuffle files are never read again, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    with session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        planned_df = rows.select("*")
    checkpointed_df = planned_df.checkpoint()
    _checkpoint_paths[checkpointed_df] = (
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the checkpoint files of DataFrames returned by ``checkpointed``. They must not be read afterwards."""
    for df in dfs:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_checkpoint_paths.pop(df))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key into at least one partition per core, up to the shuffle partition count for large inputs.

    By default, Spark coalesces small partitions, which hurts parallelism when the next step multiplies rows or
    opens a file per key.
    """
    spark = rows.sparkSession
    shuffle_partitions = _get_shuffle_partitions(spark)
    num_partitions = spark.sparkContext.defaultParallelism
    if shuffle_partitions > num_partitions:
        num_partitions = max(
            num_partitions,
            min(shuffle_partitions, _estimate_size_bytes(rows) // _MIN_PARTITION_BYTES),
        )
    return rows.repartition(num_partitions, *keys)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], expansion_factor: int = 1
) -> DataFrame:
    """Repartition by key into one partition per ``TASK_BYTES``, so task size stays bounded as the input grows.

    ``expansion_factor`` estimates the next step's output rows per input row. The input is returned unchanged if it is
    streaming, has an unknown size, or fits in a single wave of tasks.
    """
    if rows.isStreaming or (size_bytes := _estimate_size_bytes(rows)) >= _UNKNOWN_BYTES:
        return rows
    shuffle_partitions = _get_shuffle_partitions(rows.sparkSession)
    num_partitions = size_bytes * expansion_factor // TASK_BYTES
    if num_partitions <= min(
        shuffle_partitions, rows.sparkSession.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(
        min(num_partitions, max(shuffle_partitions, _MAX_PARTITIONS)), *keys
    )


def repartition_single_file(rows: DataFrame) -> DataFrame:
    """Repartition a small single-file input across all cores so downstream work does not run in a single task."""
    is_single_small_file = (
        _estimate_size_bytes(rows) <= _SMALL_FILE_BYTES and len(rows.inputFiles()) == 1
    )
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if is_single_small_file
        else rows
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup table, using its row count if the size is unknown (e.g. a JDBC source).

    Intended for tables that do not grow with the warehouse network, such as the calendar. Joining them must not shuffle
    the raw lines, even on clusters where automatic broadcast joins are disabled.
    """
    size_bytes = _estimate_size_bytes(lookup_df)
    if size_bytes >= _UNKNOWN_BYTES:
        return broadcast_if_few_rows(lookup_df)
    return lookup_df.hint("broadcast") if size_bytes <= BROADCAST_BYTES else lookup_df


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether a lookup table is small enough, relative to ``TASK_BYTES``, for every task to hold a copy."""
    return _estimate_size_bytes(lookup_df) <= TASK_BYTES * _MAX_LOOKUP_FRACTION


def broadcast_if_few_rows(lookup_df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if there are at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return (
        lookup_df.hint("broadcast")
        if lookup_df.count() <= MAX_BROADCAST_ROWS
        else lookup_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed from their lineage."""
    if rows.is_cached:
        yield rows
        return
    # Let AQE coalesce the cached plan. Otherwise small results keep all shuffle partitions and write one file for each.
    with session_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        True,
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: bool | int
) -> Iterator[None]:
    """Temporarily override a Spark config value and restore it on exit, holding a per-key lock for thread safety."""
    with _setting_locks.setdefault(name, threading.RLock()):
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
