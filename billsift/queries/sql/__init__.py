"""What the queries return, stated once more in plain, brute-force DuckDB SQL. The tests compare the two.

A file is named for the query that it states, and shared steps are in `parts`. `{{name}}` stands for that statement as
a subquery, which then reads the tables and common table expressions that are in scope there.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """One self-contained SELECT over the ledger's tables."""
    path = _SQL_FOLDER / f"{name}.sql"
    text = (
        path if path.is_file() else _SQL_FOLDER / "parts" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda used: f"(\n{load_sql(used[1])})", text)
