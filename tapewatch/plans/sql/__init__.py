"""Reference implementations of the queries in DuckDB SQL.

These statements favour clear correctness over performance: they use self-joins and unbounded
windows where the Spark queries cannot. The tests compare the two implementations. Each statement
reads the tables in a data folder through views of the same name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    """Recursively load the `shared/` CTEs named in `-- uses:` lines, in dependency order."""
    ctes: dict[str, str] = {}
    for name in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
        body = _read(f"shared/{name}")
        ctes |= _resolve_shared_ctes(body) | {name: body}
    return ctes


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement, including its shared CTEs."""
    return with_shared_ctes(_read(name))


def with_shared_ctes(sql: str) -> str:
    """Prepend a `WITH` clause defining any shared CTEs the statement uses."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_shared_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
