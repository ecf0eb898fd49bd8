"""Parse lines of CSV text into typed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from spokelake.functions.columns import quoted
from spokelake.functions.text import is_blank, split_csv_fields
from spokelake.sources.schemas import (
    CORRUPT_RECORD_COLUMN,
    SchemaError,
    TextFormats,
    is_flat_schema,
    record_type,
)

# Spark's CSV parser fails the whole task on a line with more fields than this.
_PARSER_FIELD_LIMIT = 20_480


def is_header() -> Column:
    """Return a predicate that matches the first line of a file, regardless of its content."""
    return F.col("line_no").eqNullSafe(1)


def parse_csv(
    lines: DataFrame,
    schema: StructType,
    formats: TextFormats,
    keep: Sequence[Column | str] = (),
    text: Column | None = None,
) -> DataFrame:
    """Parse each non-blank ``line`` into the ``keep`` columns, fields and corrupt record column.

    Fields are trimmed and matched by position. A record is invalid if it has too few or too many
    fields, or if a field fails to cast. It then retains the fields that did parse, and its raw line
    is stored in the corrupt record column. If given, ``text`` is parsed instead of the line, for
    callers that reorder or normalize fields first.
    """
    record_schema = record_type(schema, formats)
    if not is_flat_schema(record_schema):
        raise SchemaError("CSV can only be read under a schema without nested fields")

    fields_by_alias = {f"_{index}": field for index, field in enumerate(record_schema)}
    # Spark would parse "5d" as 5.0, so doubles are read as strings and cast below.
    double_aliases = [
        alias
        for alias, field in fields_by_alias.items()
        if field.dataType == DoubleType()
    ]
    schema_ddl = ", ".join(
        f"{alias} {'string' if alias in double_aliases else field.dataType.simpleString()}"
        for alias, field in fields_by_alias.items()
    )
    options = {
        **formats.reader_options(),
        "columnNameOfCorruptRecord": "_fault",
        "nullValue": formats.null_token,
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
        "escape": '"',
    }
    text = _truncate_extra_fields(
        F.col("line") if text is None else text, len(fields_by_alias)
    )
    record = F.from_csv(text, f"{schema_ddl}, _fault string", options)
    # The generator blocks filter and projection pushdown, so each line is parsed once and in full,
    # and a record's validity never depends on which columns are selected downstream.
    parsed_df = lines.filter(~is_blank("line")).select("*", F.inline(F.array(record)))

    double_exprs = [
        f"{_parse_double_sql(alias)} AS {alias}_number" for alias in double_aliases
    ]
    cast_failures = [
        f"{alias} IS NOT NULL AND {alias}_number IS NULL" for alias in double_aliases
    ]
    field_exprs = [
        f"{alias}{'_number' if alias in double_aliases else ''} AS {quoted(field.name)}"
        for alias, field in fields_by_alias.items()
    ]
    corrupt_expr = f"if({' OR '.join(['_fault IS NOT NULL', *cast_failures])}, line, NULL) AS {CORRUPT_RECORD_COLUMN}"
    return parsed_df.selectExpr("*", *double_exprs).select(
        *keep, *map(F.expr, [*field_exprs, corrupt_expr])
    )


def _parse_double_sql(column: str) -> str:
    return f"if(contains('0123456789.', right({column}, 1)), try_cast({column} AS double), NULL)"


def _truncate_extra_fields(line: Column, field_count: int) -> Column:
    """Truncate ``line`` to at most one extra field if it could exceed the parser's field limit."""
    truncated = F.array_join(F.slice(split_csv_fields(line), 1, field_count + 1), ",")
    return F.when(F.octet_length(line) < _PARSER_FIELD_LIMIT, line).otherwise(truncated)
