"""Reference DuckDB SQL for the queries that have an exactly defined result.

The statements favour clarity over scalability, and the tests compare the Spark results against them.
They read views named after the input tables. `{{name}}` expands to another SQL file as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_equivalent_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    file = _SQL_DIR / f"{name}.sql"
    template = (
        file if file.is_file() else _SQL_DIR / "parts" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_equivalent_sql(match[1])})", template
    )
