"""DuckDB reference SQL that tests use to verify the exact (non-approximate) columns of selected corpus queries."""

from importlib.resources import files


def read_statement(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
