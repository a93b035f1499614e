"""Load the DuckDB reference queries used to validate the Spark jobs on small datasets.

Each `sql/<name>.sql` file contains one SELECT. A `-- uses: a, b` directive includes other files as
CTEs, and `a=c` substitutes file `c` for `a` in all dependencies listed after it.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_duckdb_sql(name: str) -> str:
    """Load the named statement with its dependencies, ready to run against the input tables."""
    return with_dependencies(_read_statement(name))


def with_dependencies(statement: str) -> str:
    """Resolve `uses` directives recursively and prepend the dependencies to `statement` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for directive in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in directive.split(","):
                table, _, override = dependency.strip().partition("=")
                if table not in ctes:
                    dependency_sql = _read_statement(override or table)
                    collect_dependencies(dependency_sql)
                    ctes[table] = dependency_sql

    collect_dependencies(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _read_statement(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL statement named {name!r}.")
