"""Load each query's reference .sql file as a complete DuckDB statement over the input tables.

The files define the expected results, favoring clarity over scalability, and the tests compare
each query against its file. A `-- uses: a, b` directive makes the results of a.sql and b.sql
available as CTEs with those names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_statement(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return name in _read_sql_files()


def load_statement(name: str) -> str:
    """Load `<name>.sql` with all its dependencies."""
    return prepend_dependencies(_read_sql_files()[name])


def prepend_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for dependencies in re.findall(
            r"^-- uses: (.*)$", statement, flags=re.MULTILINE
        ):
            for name in dependencies.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_sql_files()[name])
                    ctes[name] = f"{name} AS MATERIALIZED (\n{_read_sql_files()[name]})"

    collect_dependencies(sql)
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
