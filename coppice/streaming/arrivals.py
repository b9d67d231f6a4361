"""Stream Parquet files from an inbox directory, and replay stored tables through one."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from coppice.sources.files import Folder
from coppice.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1000
_DELIVERED = "_DELIVERED"


def read_inbox(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a field table as a stream from the Parquet files that arrive anywhere under ``inbox``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(inbox)


def replay(df: DataFrame, state_dir: str, table: str, n_batches: int) -> DataFrame:
    """Replay a stored field table as a stream, as in a backfill. A plot's rows may span several micro-batches.

    The rows are copied to a new inbox under ``state_dir`` only once, because a second copy would be
    ingested as new data.
    """
    spark = df.sparkSession
    folder = Folder(spark, state_dir)
    if not folder.has(_DELIVERED):
        inbox = f"inbox-{uuid.uuid4().hex}"
        bucketed_df = df.withColumn(
            "parcel", pmod(xxhash64(*df.columns), lit(n_batches))
        )
        bucketed_df.write.parquet(folder / inbox, partitionBy="parcel")
        n_files = len(spark.read.schema(df.schema).parquet(folder / inbox).inputFiles())
        folder.publish_text(_DELIVERED, f"{inbox} {max(1, ceil(n_files / n_batches))}")
    inbox, files_per_batch = folder.read_text(_DELIVERED).split()
    return read_inbox(spark, folder / inbox, table, int(files_per_batch))


def process_available_batches(
    df: DataFrame, checkpoint_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all data that has arrived since the last call in micro-batches, then return.

    After a restart Spark retries the unfinished batch with the same ID, so ``write_batch`` must be
    idempotent and skip batch IDs that it has already committed.
    """
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(write_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
