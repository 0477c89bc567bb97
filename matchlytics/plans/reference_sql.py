"""DuckDB reference statements that independently define the expected query results.

A statement can include another as a subquery with a named placeholder, as in ``FROM {player_performance}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference statement with the given name exists."""
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Return the named statement with placeholders expanded recursively, ready to run on views of the input tables."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{render_statement(match[1])})",
        _SQL_FILES[name].read_text(),
    )
