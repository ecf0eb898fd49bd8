"""Reference queries in DuckDB SQL, used to verify the output of each job with exact results.

Each query is stored next to its job as ``<job>.sql`` and reads views named after the input tables.
The queries favour clarity over performance. ``{{name}}`` expands to the query in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load ``name.sql``, recursively expanding references to other queries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
