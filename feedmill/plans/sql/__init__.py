"""DuckDB reference SQL for the built-in queries, written independently of the Spark implementations.

The statements run in a UTC session against views named after the dataset's tables. A ``{{name}}`` placeholder expands
to the contents of ``shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL, recursively expanding placeholders for shared fragments."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_statement(f"shared/{match[1]}").strip(),
        template,
    )
