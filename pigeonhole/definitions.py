"""What each query returns, stated independently in DuckDB's SQL.

A definition is the `.sql` file with the query's name, beside the query's code. It reads the input
tables as views and uses the query's default parameters. The tests compare the two results.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_definitions() -> dict[str, Path]:
    """Every definition, and every part that definitions share, by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_includes(statement: str) -> str:
    """`statement` with each `${part}` replaced by that part as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda part: f"(\n{load_sql_definition(part[1])})", statement
    )


def load_sql_definition(name: str) -> str:
    """The whole statement for `name`."""
    return expand_includes(list_definitions()[name].read_text())
