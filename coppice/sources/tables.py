"""Directory-based storage for a job's input and output tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coppice import __version__
from coppice.operators.keys import require_unique
from coppice.session import (
    apply_runtime_settings,
    output_folder,
    side_by_side,
    scale_shuffle_partitions,
)
from coppice.sources.csv import read_csv, write_csv
from coppice.sources.files import Folder, fingerprint_files
from coppice.sources.schemas import FIELD_TABLES, LOOKUPS, SCHEMAS, require_schema


class Inputs:
    """The input tables, each stored as a Parquet file or directory named ``<name>.parquet``.

    Tables listed in ``undelivered`` are treated as empty, whether or not they exist.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, undelivered: Iterable[str] = ()
    ):
        apply_runtime_settings(spark)
        folder = Folder(spark, input_dir)
        scale_shuffle_partitions(
            spark, sum(folder.size(f"{name}.parquet") for name in FIELD_TABLES)
        )
        self.spark = spark
        self.folder = input_dir.rstrip("/")
        self._tables = {
            name: spark.createDataFrame([], SCHEMAS[name]).limit(0)
            for name in undelivered
        }

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._tables[name]

    def check(self, name: str) -> None:
        """Validate a stored table against its declared schema, raising ``SchemaError`` on a mismatch."""
        require_schema(name, self.spark.read.parquet(self.path(name)).schema)

    def version(self) -> str:
        """Return the library version combined with a fingerprint of the field table, lookup and climate grid files."""
        entries = set(Folder(self.spark, self.folder).names())
        tables = [
            name
            for name in (*FIELD_TABLES, *LOOKUPS, "climate_grid")
            if f"{name}.parquet" in entries
        ]
        return f"{__version__}-{fingerprint_files(self.spark, [self.path(name) for name in tables])}"


class TableStore:
    """A job's output tables: Parquet for downstream jobs and, if published, CSV for users and other tools.

    A table is up to date only if its commit marker matches the store's input version. The marker is cleared
    before a table is written and populated last, so a partially written table is never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        input_version: str = "unversioned",
    ):
        self.spark = spark
        self.folder = Folder(spark, output_folder(spark, output_dir))
        self.input_version = input_version

    def section(self, name: str) -> TableStore:
        """Return a store for one job's tables in the subdirectory ``name``."""
        return TableStore(self.spark, self.folder / name, self.input_version)

    def depending_on(self, settings: str) -> TableStore:
        """Return a store in the same directory whose tables are also invalidated when ``settings`` changes."""
        return TableStore(
            self.spark, self.folder.path, f"{self.input_version} {settings}"
        )

    def finished(self, name: str) -> bool:
        return self.version_of(name) == self.input_version

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(
            self.folder / f"{name}.parquet"
        )

    def read_published(self, name: str) -> DataFrame:
        """Read a table from its published CSV files."""
        return read_csv(self.spark, self.folder / f"{name}.csv", self._schema(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        stored_df = self._write_typed(name, df)
        self._sign(name, stored_df.schema)
        return stored_df

    def publish(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Overwrite a table, validate that ``key`` is unique, then overwrite its CSV export."""
        stored_df = self._write_typed(name, df)
        require_unique(stored_df, key, name)
        write_csv(stored_df, self.folder / f"{name}.csv")
        self._sign(name, stored_df.schema)
        return stored_df

    def ensure(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a table, building and writing it first unless it is up to date."""
        return self.read(name) if self.finished(name) else self.write(name, build())

    def ensure_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Run :meth:`ensure` concurrently for independent tables."""
        return dict(
            zip(
                builders,
                side_by_side(
                    self.spark,
                    [partial(self.ensure, *item) for item in builders.items()],
                ),
            )
        )

    def version_of(self, name: str) -> str | None:
        """Return the input version a table was built from, or None if the table is missing or partially written."""
        return self._receipt(name).get("input_version")

    def _write_typed(self, name: str, df: DataFrame) -> DataFrame:
        if self.folder.has(_commit_marker_path(name)):
            self.folder.write_text(_commit_marker_path(name), "")
        path = self.folder / f"{name}.parquet"
        df.write.parquet(path, mode="overwrite", compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def _sign(self, name: str, schema: StructType) -> None:
        commit_metadata = {
            "input_version": self.input_version,
            "schema": schema.jsonValue(),
        }
        self.folder.write_text(_commit_marker_path(name), json.dumps(commit_metadata))

    def _receipt(self, name: str) -> dict:
        try:
            return json.loads(self.folder.read_text(_commit_marker_path(name)))
        except json.JSONDecodeError:
            return {}

    def _schema(self, name: str) -> StructType:
        commit_metadata = self._receipt(name)
        if not commit_metadata:
            raise FileNotFoundError(
                f"{self.folder.path} holds no finished table {name}"
            )
        return StructType.fromJson(commit_metadata["schema"])


def _commit_marker_path(name: str) -> str:
    return f"{name}.parquet/_RECEIPT"
