"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each package keeps them in its ``sql`` folder. They define the expected results without regard for scale,
and the tests validate the Spark jobs against them. ``{{name}}`` expands to the definition of that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. SQL cannot define estimates, models or file counts."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return the expanded SQL for ``name``, which reads from views named after the input tables."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_sql_definition(match[1])})", template
    )
