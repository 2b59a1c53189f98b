"""Reference implementations of selected corpus queries in DuckDB SQL, used by the tests."""

from __future__ import annotations

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query, which expects its input tables as views."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
