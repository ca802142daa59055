"""DuckDB reference SQL that defines a query's expected result independently of Spark.

Each ``.sql`` file is stored next to its query and contains one SELECT over the raw tables. A line
such as ``-- uses: ledger`` declares dependencies on other files, whose results it reads as tables.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of ``name`` in topological order."""
    lines = (
        line
        for line in _load_statements()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    )
    direct_deps = [
        dep for line in lines for dep in line.removeprefix(_DEPENDENCY_PREFIX).split()
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def has_expected_sql(name: str) -> bool:
    """Return whether reference SQL exists for the named query."""
    return name in _load_statements()


def expected_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes the named query's expected result."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
