"""Transforms for flattening nested records. Each is one projection, for use with ``transform``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import TimestampType

from spokelake.functions.columns import column, quoted
from spokelake.functions.times import to_utc_ntz


def hoist_struct(rows: DataFrame, name: str, prefix: str = "") -> DataFrame:
    """Flatten a struct column into top-level columns, placed first. Raises on a name collision."""
    fields = rows.schema[name].dataType.names
    other_columns = [col_name for col_name in rows.columns if col_name != name]
    existing_names = {col_name.lower() for col_name in other_columns}
    collisions = [
        field for field in fields if f"{prefix}{field}".lower() in existing_names
    ]
    if collisions:
        raise ValueError(
            f"fields {collisions} of {name} clash with other columns; give a prefix"
        )
    field_exprs = [
        f"{quoted(name)}.{quoted(field)} AS {quoted(prefix + field)}"
        for field in fields
    ]
    return rows.selectExpr(*field_exprs, *map(quoted, other_columns))


def replace_column(
    rows: DataFrame, name: str, derive: Callable[[Column], Column]
) -> DataFrame:
    """Replace a column with the result of applying ``derive`` to it, and move it to the front."""
    other_columns = [column(col_name) for col_name in rows.columns if col_name != name]
    return rows.select(derive(column(name)).alias(name), *other_columns)


def instants_in_utc(rows: DataFrame) -> DataFrame:
    """Convert every timezone-aware timestamp column to ``timestamp_ntz`` in UTC."""
    timestamp_columns = [
        field.name for field in rows.schema if field.dataType == TimestampType()
    ]
    return rows.withColumns(
        {name: to_utc_ntz(column(name)) for name in timestamp_columns}
    )
