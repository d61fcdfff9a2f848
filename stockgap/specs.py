"""Reference SQL for the queries, stored in each package's ``sql`` folder.

The statements target DuckDB and favor clarity over scalability. They serve as the readable
specification of each result, and the tests compare the Spark implementation against them.

A file may declare dependencies with a leading ``-- uses: a, b``. Those statements are prepended as
common table expressions (CTEs). ``a as b`` substitutes statement ``a`` for table or statement ``b``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Model and sketch results have no SQL equivalent."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a statement with its dependencies. It expects views named after the source tables."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    if not ctes:
        return sql
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            name, _, alias = dependency.partition(" as ")
            if (alias or name) not in ctes:
                cte_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(cte_sql, ctes)
                ctes[alias or name] = cte_sql
