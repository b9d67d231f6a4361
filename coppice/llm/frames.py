"""DataFrame I/O, join and aggregation helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from coppice.operators.keys import join_group_aggregates, broadcast_if_small
from coppice.session import (
    apply_runtime_settings,
    create_literal_table,
    materialise,
    output_folder,
)

Value = TypeVar("Value")
Batches = Iterator[pa.RecordBatch]

BROADCAST_BYTES = 16 << 20
SMALL_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<source>/<name>.parquet``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for parallelism if it is small and has fewer input files than there are cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    needs_repartition = (
        size_bytes <= n_cores * SMALL_BYTES_PER_CORE and len(df.inputFiles()) < n_cores
    )
    return df.repartition(n_cores) if needs_repartition else df


def materialize(
    df: DataFrame, path: str | None = None, folders: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default in the shared folder, and read it back.

    Like a checkpoint, it survives executor loss. Later reads get column pruning and partition pruning on ``folders``.
    """
    path = output_folder(df.sparkSession, path)
    df.write.option("parquet.block.size", 32 << 20).parquet(
        path, partitionBy=list(folders), compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucket the table so that joins on ``key`` do not shuffle it.

    The catalogue entry is dropped as soon as the table has been resolved.
    """
    spark = df.sparkSession
    table_name = f"coppice_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(n_buckets, key).option("parquet.block.size", 32 << 20)
    writer.saveAsTable(
        table_name, "parquet", path=output_folder(spark), compression="zstd"
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def skew_join(
    df: DataFrame, per_key_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join that splits skewed keys in ``df`` across multiple tasks."""
    apply_runtime_settings(df.sparkSession)
    return join_group_aggregates(df, per_key_df, join_keys, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is at most ``BROADCAST_BYTES``, otherwise fall back to a skew join."""
    lookup_df = materialise(lookup_df)
    size_bytes = (
        lookup_df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return skew_join(df, lookup_df, join_keys, how)


def unpack_row_struct(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct, which isolates input columns from intermediate ones, and append ``result_cols``."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in input_cols), *result_cols
    )


def with_range_offsets(df: DataFrame, size: Column) -> DataFrame:
    """Add ``range_offset``, the cumulative ``size`` of all preceding ranges, to materialised, range-partitioned rows.

    ``range`` holds each row's partition id, so only one value per partition is collected to the driver.
    """
    sizes = dict(sorted(df.groupBy("range").agg(size).collect()))
    offset_rows = zip(sizes, accumulate(sizes.values(), initial=0))
    offsets = create_literal_table(
        df.sparkSession, offset_rows, "range int, range_offset long"
    )
    return df.join(broadcast_if_small(offsets, len(sizes)), "range")


def sum_over_partitions(
    df: DataFrame, partition_func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` vectors that ``partition_func`` returns per partition, aggregating through a shuffle."""

    def emit_partial_sums(batches: Batches) -> Batches:
        vector = np.ravel(partition_func(batches)).astype(np.float64)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"slot": indices, "value": vector[indices]})

    sums = (
        df.mapInArrow(emit_partial_sums, "slot long, value double")
        .groupBy("slot")
        .agg(F.sum("value").alias("value"))
    )
    table, total = sums.toArrow(), np.zeros(size)
    total[table["slot"].to_numpy()] = table["value"].to_numpy()
    return total


class BroadcastModel(Generic[Value]):
    """A model of bounded size, broadcast with its code to each executor once and cached across tasks.

    When used as a context manager, the broadcast is destroyed on exit.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._sent = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def __enter__(self) -> BroadcastModel[Value]:
        return self

    def __exit__(self, *_: object) -> None:
        self._sent.destroy()

    @property
    def value(self) -> Value:
        cache = self._sent.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]
