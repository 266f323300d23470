"""Reference DuckDB SQL for cross-checking the results of the Spark queries.

Each statement is stored in the ``sql`` folder next to its Spark query. It reads the source feeds as
views of the same name, and can reference other statements by file name as if they were views.
A ``{name}`` placeholder inlines a statement instead, so it sees tables redefined by the enclosing query.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBQUERY_PLACEHOLDER_PATTERN = re.compile(r"\(\{(\w+)\}\)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Approximate queries and ML models have none."""
    return name in _load_statements()


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, inlining its dependencies as CTEs or subqueries."""
    statements = _load_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = [
                relation
                for relation in _RELATION_PATTERN.findall(statements[current])
                if relation in statements
            ]
            pending += dependencies[current]
    ctes = (
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _SUBQUERY_PLACEHOLDER_PATTERN.sub(
        lambda match: f"({build_duckdb_sql(match[1])})", statement
    )
