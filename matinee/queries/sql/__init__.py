"""Reference implementations of the queries in DuckDB SQL. The tests compare each query against its reference.

A file may start with ``-- uses: a, b``. The files ``a.sql`` and ``b.sql`` are then prepended as common table
expressions (CTEs) named ``a`` and ``b``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def statement(name: str) -> str:
    """Build the full SQL statement for a query. It reads from views named after the input tables."""
    fragments: dict[str, str] = {}
    _collect_sql_fragments(name, fragments)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in fragments.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def _collect_sql_fragments(name: str, fragments: dict[str, str]) -> None:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    if uses_match := _USES_PATTERN.match(sql):
        for dependency in uses_match[1].split(", "):
            _collect_sql_fragments(dependency, fragments)
    fragments.setdefault(name, _USES_PATTERN.sub("", sql))
