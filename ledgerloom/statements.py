"""Load the reference SQL used to verify each query's result on another engine.

Each query's SQL lives in the adjacent ``sql`` directory, uses the DuckDB dialect, and refers to tables by
name. Views shared by several statements live in this package's own ``sql`` directory.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """Return the self-contained SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    return load_sql(package, query.__name__) if package else None


def load_sql(package: str, name: str) -> str | None:
    """Load a package's named SQL statement with its views inlined as CTEs, or return None if it does not exist."""
    path = files(package) / "sql" / f"{name}.sql"
    if not path.is_file():
        return None
    body = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{view_name} AS (\n{sql})"
        for view_name, sql in _resolve_view_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the shared views that the SQL references, directly or transitively, in dependency order."""
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        path = files(__package__) / "sql" / f"{name}.sql"
        if name not in views and path.is_file():
            definition = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(definition) | {name: definition}
    return views
