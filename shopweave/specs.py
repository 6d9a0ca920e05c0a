"""Reference SQL definitions of the job outputs, written for DuckDB over the source tables.

Each package keeps its definitions in its ``sql`` directory. They favour clarity over scalability
and share no code with the Spark jobs, so tests can compare the two implementations. A definition
references another by name in double braces, as in ``FROM {{curated_rows}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def expand_references(sql: str) -> str:
    """Replace each ``{{name}}`` reference with its definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )


def load_definition(name: str) -> str:
    """Load the named SQL definition with all references expanded."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))
