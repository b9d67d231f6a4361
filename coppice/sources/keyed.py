"""A Parquet table that supports upserts without rewriting unchanged rows."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod

from coppice.session import create_literal_table
from coppice.sources.files import Folder

_COMMITTED = "_COMMITTED"
BUCKETS = 4096


class KeyedTable:
    """A merge-on-read table stored as numbered batches of changes. Reads return the latest row for each key.

    Each write attempt creates a new directory that becomes visible only once it has a commit marker, so a failed
    write leaves the table unchanged. After ``snapshot_every`` batches the table is compacted into a snapshot.
    Reads start from the latest snapshot, so the table's owner may delete older directories.

    With ``bucket_by``, files are sorted by a hash bucket of those key columns. Reads that pass ``matching``
    can then skip the row groups and pages of all other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 32,
        bucket_by: Sequence[str] = (),
    ):
        self._bucket = (
            pmod(F.hash(*bucket_by), lit(BUCKETS)).alias("_bucket")
            if bucket_by
            else None
        )
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing has been committed."""
        active_dirs = self._live_folders()
        return int(active_dirs[0].split("-")[0]) if active_dirs else None

    def upsert(self, changes_df: DataFrame, batch_id: int) -> bool:
        """Commit rows with unique keys as ``batch_id``. Return False if it or a later batch is already committed."""
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id <= last_batch_id:
            return False
        self._commit(changes_df, batch_id, "changes")
        if len(self._live_folders()) > self.snapshot_every:
            self._commit(self.read(), batch_id, "snapshot")
        return True

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally semi-joined to the key columns in ``matching``."""
        active_dirs = self._live_folders()
        if not active_dirs:
            return create_literal_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, _batch bigint, _bucket int")
        df = reader.parquet(*(self.folder / name for name in active_dirs))
        columns = df.columns[:-2]
        if matching is not None:
            if self._bucket is not None:
                bucket_ids = ", ".join(
                    str(bucket)
                    for (bucket,) in matching.select(self._bucket).distinct().collect()
                )
                df = df.filter(f"_bucket IN ({bucket_ids or 'NULL'})")
            df = df.join(matching, matching.columns, "left_semi")
        if len(active_dirs) > 1:
            latest_values = [
                max_by(name, "_batch").alias(name)
                for name in columns
                if name not in self.key
            ]
            df = df.groupBy(self.key).agg(*latest_values)
        return df.select(columns)

    def _commit(self, df: DataFrame, batch_id: int, commit_type: str) -> None:
        dir_name = f"{batch_id:012d}-{commit_type}-{uuid.uuid4().hex}"
        if self._bucket is not None:
            df = (
                df.select("*", self._bucket)
                .hint("rebalance", "_bucket")
                .sortWithinPartitions("_bucket")
            )
        df.withColumn("_batch", lit(batch_id).cast("bigint")).write.parquet(
            self.folder / dir_name
        )
        self.folder.write_text(f"{dir_name}/{_COMMITTED}", "")

    def _live_folders(self) -> list[str]:
        """List committed directories, newest first, up to and including the latest snapshot."""
        active_dirs = []
        for name in sorted(self.folder.names(), reverse=True):
            if re.fullmatch(r"\d+-(changes|snapshot)-\w+", name) and self.folder.has(
                f"{name}/{_COMMITTED}"
            ):
                active_dirs.append(name)
                if "snapshot" in name:
                    break
        return active_dirs
