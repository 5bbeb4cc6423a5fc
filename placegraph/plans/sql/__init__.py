"""Reference DuckDB SQL defining expected query results, over views named after the input tables.

The SQL favours clarity over speed, and the tests validate the Spark jobs against it. A file may
start with `-- uses: a, b` to declare dependencies on other files and query their results by name.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_DEPENDENCY_PREFIX = "-- uses:"


def list_query_names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that includes the query's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    all_deps = [
        dep
        for direct_dep in direct_deps
        for dep in _resolve_dependencies(direct_dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))
