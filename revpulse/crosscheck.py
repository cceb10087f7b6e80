"""Reference DuckDB SQL queries that compute each job's expected output from views of the input tables.

The queries favor clarity over scalability, and the tests compare every job with its query. A query declares
CTE dependencies with a ``-- uses: first, second`` line. A ``{{name}}`` placeholder inlines that query as a
subquery instead, so it sees any table redefinitions in scope at that point.
"""

import re
from importlib.resources import files

_PACKAGES = ("revpulse.plans", "revpulse.streaming", "revpulse.models")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Return the named SQL statement with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether the named SQL statement exists."""
    return _text(name) is not None


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _text(name)
    if sql is None:
        raise KeyError(f"there is no SQL statement named {name}")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {
        name: _SUBQUERY_PATTERN.sub(lambda match: f"({load_statement(match[1])})", sql)
    }


def _text(name: str) -> str | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next(
        (path.read_text(encoding="utf-8") for path in candidates if path.is_file()),
        None,
    )
