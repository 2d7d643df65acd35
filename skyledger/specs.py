"""Reference SQL specifications (DuckDB dialect) that define each query's expected result.

The ``sql/<name>.sql`` file next to a query's module defines its result independently of the Spark code, and
the tests compare the two. A specification may select from the shared views in ``operators/sql/views``
as if they were tables; all view names start with ``v_``.
"""

from __future__ import annotations

import re
from pathlib import Path

_VIEWS = Path(__file__).parent / "operators" / "sql" / "views"


def load_specification(path: Path) -> str:
    """Load a SQL file as a self-contained statement, prepending the shared views it uses as CTEs."""
    sql = path.read_text(encoding="utf-8")
    views = _resolve_view_dependencies(sql)
    if not views:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the SQL of all transitively referenced views, keyed by name and in dependency order."""
    views: dict[str, str] = {}
    for name in re.findall(r"\bv_\w+", sql):
        view_sql = (_VIEWS / f"{name}.sql").read_text(encoding="utf-8")
        views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
