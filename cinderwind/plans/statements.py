"""Reference implementations of the jobs in DuckDB SQL.

``sql/<job>.sql`` defines a job's expected result, favouring clarity over scalability, and the tests
compare the job's output against it. The statements require a view for each input data set and use
the shared views in ``sql/shared``. All timestamps are UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load the available reference queries, including their shared views, keyed by job name."""
    return {name: with_shared_views(sql) for name, sql in _read("sql").items()}


def with_shared_views(statement: str) -> str:
    """Prepend the shared views that the statement depends on as CTEs."""
    shared_views, ctes = _read("sql/shared"), {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_views and name not in ctes:
                resolve_dependencies(shared_views[name])
                ctes[name] = f"{name} AS (\n{shared_views[name]})"

    resolve_dependencies(statement)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if ctes else statement


def _read(directory: str) -> dict[str, str]:
    sql_paths = (
        path
        for path in files(__package__).joinpath(directory).iterdir()
        if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text()
        for path in sorted(sql_paths, key=str)
    }
