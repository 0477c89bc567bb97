"""Independent DuckDB reference implementations of some of the corpus queries."""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}


def has_statement(query_name: str) -> bool:
    """Return whether the named query function has a reference SQL statement."""
    return query_name in _SQL_FILES


def load_statement(query_name: str) -> str:
    """Load the reference SQL for the named query. It runs against ``documents`` and ``embeddings`` views."""
    return _SQL_FILES[query_name].read_text()
