"""Value counts across multiple columns of different types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
)

from spokelake.functions.columns import typed_literal, quoted
from spokelake.operators.frames import empty_dataframe, union_all

VALUE_COLUMN_TYPES = {
    "whole": "bigint",
    "fraction": "double",
    "moment": "timestamp_ntz",
    "text": "string",
}


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of each value, including null, per key and ``column_name``.

    Each value is stored in the :data:`VALUE_COLUMN_TYPES` column for its type and the others are
    null, which avoids a lossy cast to a common type. Columns of the same type are counted in one
    scan that reads only those columns, with partial aggregation before the shuffle.
    """
    structs_by_value_col = defaultdict(list)
    for index, name in enumerate(columns):
        value_col = _value_column_for_type(df.schema[name].dataType)
        structs_by_value_col[value_col].append(
            f"struct({index} AS number, cast({quoted(name)} AS {VALUE_COLUMN_TYPES[value_col]}) AS {value_col})"
        )
    counts = [
        df.selectExpr(*keys, f"inline(array({', '.join(struct_exprs)}))")
        .groupBy(*keys, "number", value_col)
        .count()
        for value_col, struct_exprs in structs_by_value_col.items()
    ]
    schema_template = empty_dataframe(
        df.sparkSession,
        ", ".join(" ".join(field) for field in VALUE_COLUMN_TYPES.items()),
    )
    column_name = F.get(typed_literal(list(columns), "array<string>"), "number").alias(
        "column_name"
    )
    return union_all([*counts, schema_template]).select(
        *keys, column_name, *VALUE_COLUMN_TYPES, "count"
    )


def _value_column_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    if isinstance(data_type, (FloatType, DoubleType)):
        return "fraction"
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return "moment"
    return "text"
