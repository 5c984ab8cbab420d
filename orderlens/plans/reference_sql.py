"""Reference SQL for the jobs, in DuckDB's dialect.

Each ``<job>.sql`` file beside the jobs states what the job returns, over
the tables registered as views under their own names. Files starting with
an underscore define shared views (``_complete_orders``: typed complete
feed rows); ``clean_orders`` reads that view, and any job reading
``complete_orders`` or ``clean_orders`` gets them prefixed as common table
expressions. Tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

# Shared views in dependency order: each may read the ones before it.
VIEWS = {"complete_orders": "_complete_orders", "clean_orders": "clean_orders"}


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def _body(stem: str) -> str:
    sql = (HERE / f"{stem}.sql").read_text()
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _reads(sql: str, view: str) -> bool:
    return re.search(rf"\b{view}\b", sql) is not None


def reference_sql(name: str) -> str:
    """Standalone SQL of job ``name``."""
    sql = _body(name)
    needed: list[str] = []
    frontier = sql
    for view in reversed(list(VIEWS)):
        if view != name and (_reads(frontier, view) or any(_reads(_body(VIEWS[n]), view) for n in needed)):
            needed.insert(0, view)
    if not needed:
        return sql
    ctes = ",\n".join(f"{v} AS (\n{_body(VIEWS[v])}\n)" for v in needed)
    if sql[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {ctes},\n{sql[14:].lstrip()}"
    if sql[:4].upper() == "WITH":
        return f"WITH {ctes},\n{sql[4:].lstrip()}"
    return f"WITH {ctes}\n{sql}"
