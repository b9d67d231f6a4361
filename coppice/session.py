"""Spark session configuration, checkpointing and helpers for running jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

RUNTIME_SETTINGS = {
    # One site can hold a large share of all plots, which skews joins by site. Adaptive query execution (AQE)
    # splits skewed partitions, but by default not when that would add a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A field record takes about three bytes in Parquet, so a default split would give one task over 40 million rows.
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
    # Shuffle data also compresses well: a hash aggregation uses over ten times its task's input size in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 << 20),
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

CPU_INTENSIVE_TASK_BYTES = 8 << 20
IN_MEMORY_TASK_BYTES = 1 << 20
PARTITION_INPUT_BYTES = 4 << 20

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Tracks the last value this library set for INITIAL_PARTITIONS, to distinguish it from a user override.
_MANAGED_INITIAL_PARTITIONS = "spark.coppice.initialPartitionNum"

_checkpoint_lock = threading.Lock()
_partitions_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which ``settings`` may override."""
    builder = SparkSession.builder.appName("coppice")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**STARTUP_SETTINGS, **RUNTIME_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session without overriding values that are already set."""
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size, unless the user has set it.

    AQE coalesces small partitions but never splits those of an aggregation, so with a fixed count the memory
    per task would grow with the input. The count is never lowered, as other jobs may rely on it.
    """
    target = ceil(input_bytes / PARTITION_INPUT_BYTES)
    with _partitions_lock:
        current, managed = (
            spark.conf.get(name, None)
            for name in (INITIAL_PARTITIONS, _MANAGED_INITIAL_PARTITIONS)
        )
        if current in (None, managed) and target > int(
            current or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(INITIAL_PARTITIONS, str(target))
            spark.conf.set(_MANAGED_INITIAL_PARTITIONS, str(target))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="coppice-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return a job's output directory: ``path`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        path.rstrip("/")
        if path
        else f"{get_checkpoint_dir(spark)}/coppice-{uuid.uuid4().hex}"
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialise`, but use Parquet, which is much cheaper to rescan but does not preserve partitioning."""
    path = output_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition data that is small but CPU-intensive to process, which Spark would coalesce into few tasks.

    Uses at least one partition per core, and more as the estimated size grows, up to the shuffle partition count.
    """
    spark = rows.sparkSession
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_tasks = min(
        size_bytes // CPU_INTENSIVE_TASK_BYTES,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *keys)


def repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for memory-intensive steps, with one partition per megabyte of input files.

    AQE sizes partitions by compressed shuffle bytes, but a chain of hash aggregations uses about 80 times that
    much memory. AQE still chooses the count for input that fits in one task or is not file-based.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    n_tasks = (
        ceil(
            sum(table.relation().sizeInBytes() for table in tables)
            / IN_MEMORY_TASK_BYTES
        )
        if rows.inputFiles()
        else 0
    )
    if n_tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants, embedded in the query plan so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_once(step: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``step`` on the first call and caches the result."""
    lock, cached_step = threading.Lock(), cache(step)

    def get_result() -> Result:
        with lock:
            return cached_step()

    return get_result


def side_by_side(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so that small stages can use otherwise idle task slots."""
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
