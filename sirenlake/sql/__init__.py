"""Reference DuckDB SQL for the queries, used to verify their results on small tables.

Each statement is named after its query and lives in the ``sql`` directory next to the query's code. This
directory contains the shared views.
"""

from __future__ import annotations

import re
from importlib import resources
from pathlib import Path


def load_sql_definitions(*packages: str) -> dict[str, str]:
    """Load the packages' SQL statements, keyed by query name, each with the views it depends on prepended."""
    paths = (
        path
        for package in packages
        for path in sorted(Path(resources.files(package)).glob("*/sql/*.sql"))
    )
    return {path.stem: prepend_views(path.read_text()) for path in paths}


def prepend_views(statement: str) -> str:
    """Prepend the shared views that a statement depends on as CTEs."""
    views = {
        path.stem: path.read_text() for path in Path(__file__).parent.glob("*.sql")
    }
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in views and name not in dependencies:
                collect_dependencies(views[name])
                dependencies[name] = views[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{view})" for name, view in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
