"""Reference implementations of the exact queries in plain DuckDB SQL over the input tables.

The statements favour readability over scalability, and the tests compare query results against them. A
``-- uses: a, b`` line declares a statement's dependencies, which are included as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the named table, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = files(__name__).joinpath(f"{table}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(table, sql)

    add_cte(name)
    definitions = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
