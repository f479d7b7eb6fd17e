"""Reference SQL queries, in DuckDB's dialect, used to verify the results of the Spark jobs.

Each query is stored in the ``sql`` directory next to the code it verifies and is written for
clarity rather than scale. A file can declare dependencies on others in a ``-- uses:`` line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    dependencies = []
    for line in _load_sql_files()[name].splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in (
                line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
            ):
                dependencies += [*_resolve_dependencies(dependency), dependency]
    return list(dict.fromkeys(dependencies))


def has_sql_query(name: str) -> bool:
    return name in _load_sql_files()


def build_sql_query(name: str) -> str:
    """Build a self-contained query over views named after the landed tables."""
    ctes = [
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
