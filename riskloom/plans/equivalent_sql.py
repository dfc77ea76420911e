"""Reference SQL implementations of the jobs, run on single-node DuckDB to validate their output.

Each statement is a file in an ``sql`` folder next to the jobs. A ``-- uses: a, b`` line declares its
dependencies on other statements, which are included as CTEs.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = ("plans/sql", "streaming/sql")


def equivalent_sql(name: str) -> str:
    """Return the named query with its dependencies as CTEs, ready to run on views named after the source tables."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})"
        for cte_name, query in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    candidates = (files("riskloom") / folder / f"{name}.sql" for folder in _SQL_FOLDERS)
    path = next((candidate for candidate in candidates if candidate.is_file()), None)
    if path is None:
        raise KeyError(f"there is no SQL for {name}")
    query = path.read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.*)$", query, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_statements(dependency, statements)
    statements.setdefault(name, query)
