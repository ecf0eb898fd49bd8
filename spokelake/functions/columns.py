"""Helpers for column references, null checks, literals and sums."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name. Use for names read from a schema file."""
    return F.expr(quoted(name))


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that none of the named columns is null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a list or dict of any size to a single literal of type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
