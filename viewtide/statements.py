"""Reference SQL (DuckDB dialect) for each query, used by the tests to validate Spark results.

Each statement is stored in the ``sql`` directory of its query's package. ``{{name}}`` includes another
file, and ``{{name(expression)}}`` also replaces ``$value`` in that file with the expression.
"""

import re
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


def load_statement(name: str) -> str:
    """Load the named SQL statement with its includes expanded, ready to run against the input tables."""
    return expand_includes(STATEMENT_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each include directive in ``sql`` with the statement it references."""
    return _INCLUDE_PATTERN.sub(
        lambda match: load_statement(match[1]).replace("$value", match[2] or ""), sql
    )
