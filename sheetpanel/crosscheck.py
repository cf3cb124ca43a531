"""DuckDB reference queries for validating job output on data that fits on one machine.

Each query is stored in the `sql` directory next to its job and references the input tables by name.
A `{{name}}` placeholder includes another query as a subquery.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def list_sql_files() -> dict[str, Traversable]:
    """Return all SQL files by query name, including shared subqueries."""
    sql_dirs = (
        files(f"sheetpanel.{package}") / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def has_sql(name: str) -> bool:
    """Return whether a query with this name exists."""
    return name in list_sql_files()


def duckdb_sql(name: str) -> str:
    """Load a query and recursively expand its subquery placeholders."""
    template = list_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{duckdb_sql(match[1])})", template
    )
