"""Load the equivalent DuckDB SQL stored alongside each query.

Statements read the input tables through views of the same names. A ``${name}`` placeholder expands
to the contents of ``name.sql``, wrapped in parentheses.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return True if the named query has a SQL file."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the SQL for the named query, expanding placeholders recursively."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
