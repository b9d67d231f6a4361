"""Shared fixtures: a Spark session, a small and deliberately dirty study dataset, and cached job results."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from coppice.cli import jobs
from coppice.plans.sql import statement
from coppice.session import build_session, create_literal_table
from coppice.sources.schemas import SCHEMAS
from tests.untidy import write_dirty_copy

DRAWS = 1000


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def source(tmp_path_factory) -> str:
    study_dir = tmp_path_factory.mktemp("study")
    write_dirty_copy(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", study_dir)
    return str(study_dir)


@pytest.fixture(scope="session")
def stated(source):
    """Return a function that runs a named reference SQL query on the study dataset in DuckDB."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{source}/{table_name}.parquet'"
        )
    return lambda name: connection.sql(statement(name)).to_arrow_table()


@pytest.fixture(scope="session")
def rows_of(spark):
    """Return a factory that builds an input DataFrame from partial rows, padding trailing columns with nulls."""

    def create_df(table_name: str, *rows: tuple):
        schema = SCHEMAS[table_name]
        return create_literal_table(
            spark,
            [(*row, *[None] * (len(schema) - len(row))) for row in rows],
            schema.toDDL(),
        )

    return create_df


@pytest.fixture(scope="session")
def workers():
    """Provide a process pool for the exact sampler, which would otherwise block Spark jobs by holding the GIL."""
    pool = ProcessPoolExecutor(4, get_context("spawn"))
    yield pool
    pool.shutdown(cancel_futures=True)


class JobResults:
    """Runs each job once and caches the result. Query planning dominates at this scale, so jobs run concurrently."""

    def __init__(self, spark, source: str, output_dir: Path):
        self._spark = spark
        self._source = source
        self._outputs = output_dir
        self._jobs, self._runs = jobs(), {}
        self.pool = ThreadPoolExecutor(6)

    def start(self, name: str) -> None:
        if name not in self._runs:
            self._runs[name] = self.pool.submit(self._run, name)

    def table(self, name: str) -> pa.Table:
        self.start(name)
        return self._runs[name].result()

    def __getitem__(self, name: str) -> pd.DataFrame:
        return self.table(name).to_pandas()

    def output(self, name: str) -> Path:
        """Wait for the job to finish and return its output directory."""
        self.table(name)
        return self._outputs / name

    def _run(self, name: str) -> pa.Table:
        job = self._jobs[name]
        options = {"output": str(self._outputs / name), "draws": DRAWS}
        job_kwargs = {
            option: value
            for option, value in options.items()
            if option in inspect.signature(job).parameters
        }
        return job(self._spark, self._source, **job_kwargs).toArrow()


@pytest.fixture(scope="session")
def results(request, spark, source, tmp_path_factory):
    """Provide job results by name. Jobs listed in a test module's ``JOBS`` are started eagerly."""
    job_results = JobResults(spark, source, tmp_path_factory.mktemp("outputs"))
    for item in request.session.items:
        for name in getattr(item.module, "JOBS", ()):
            job_results.start(name)
    yield job_results
    job_results.pool.shutdown(cancel_futures=True)
