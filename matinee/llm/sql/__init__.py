"""DuckDB reference SQL for the corpus queries that can be expressed in SQL. Statements read the ``documents`` view."""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
