"""Shared fixtures: a small corpus with edge-case rows, and cached query results."""

from __future__ import annotations

from functools import cache

import duckdb
import pyarrow.parquet as pq
import pytest

from coppice.llm.sql import read_statement
from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_corpus(corpus_dir)
    return str(corpus_dir)


@pytest.fixture(scope="session")
def table(corpus):
    return lambda name: pq.read_table(f"{corpus}/{name}.parquet")


@pytest.fixture(scope="session")
def result(spark, corpus):
    return cache(lambda query: query(spark, corpus).toArrow())


@pytest.fixture(scope="session")
def restated():
    """Return a function that runs a named reference SQL query in DuckDB on tables passed as keyword arguments."""

    def run_query(name: str, **tables):
        connection = duckdb.connect()
        for alias, data in tables.items():
            connection.register(alias, data)
        return connection.sql(read_statement(name)).to_arrow_table()

    return run_query
