"""Reference implementations of the queries in plain DuckDB SQL.

Each domain keeps its reference queries in its ``sql`` folder. They favor clarity over scalability,
and the tests compare the Spark jobs against them. A directive such as ``-- uses: alerts`` makes
other files in the same folder available to a query as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_spec(domain: str, name: str) -> str:
    """Load a domain's reference query with all its dependencies."""
    return with_dependencies(domain, _read_sql(domain, name))


def with_dependencies(domain: str, sql: str) -> str:
    """Prepend a query's transitive dependencies from the domain's SQL files as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(domain, name)})"
        for name in dict.fromkeys(_resolve_dependencies(domain, sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(domain: str, name: str) -> str:
    return (files(f"tallyard.{domain}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _resolve_dependencies(domain: str, sql: str) -> list[str]:
    names = [
        name
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]
    return [
        dep
        for name in names
        for dep in (*_resolve_dependencies(domain, _read_sql(domain, name)), name)
    ]
