"""DuckDB reference SQL for the queries of the same name, written for clarity rather than speed.

A SQL file can reference another file's result by using that file's name as a table name.
"""

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__package__).iterdir()
        if file.name.endswith(".sql")
    }


def list_sql_names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(_load_statements())


def with_dependencies(sql: str) -> str:
    """Wrap ``sql`` in a WITH clause that defines its direct and transitive dependencies as CTEs."""
    statements, ctes = _load_statements(), {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(query):
            if name in statements and name not in ctes:
                collect_dependencies(statements[name])
                ctes[name] = f"{name} AS (\n{statements[name]})"

    collect_dependencies(sql)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
        if ctes
        else sql
    )


def build_sql(name: str) -> str:
    """Return the statement ``name`` with its dependencies, ready to run on views of the tables."""
    return with_dependencies(_load_statements()[name])
