"""Strict parsing of a single JSON value, shared by the JSON Lines and document readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from spokelake.sources.schemas import TextFormats, build_struct

# Maps Spark type names to JSON type names. Any type not listed is a number.
_JSON_KINDS = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def read_json(
    text: Column | str, data_type: DataType, formats: TextFormats = TextFormats()
) -> Column:
    """Parse ``text`` as ``data_type`` into a struct's ``value`` field, with failed parts null.

    ``from_json`` stops after the first value and would silently drop a second record on the same
    line. To detect this, the text is wrapped in an object with a trailing sentinel key that is only
    reached if nothing else follows the value. Check the result with :func:`is_clean_parse_sql`.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}'))
    options = {
        **formats.reader_options(),
        "columnNameOfCorruptRecord": "fault",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    wrapper_schema = build_struct(
        value=data_type, closed=BooleanType(), fault=StringType()
    )
    return F.from_json(wrapped, wrapper_schema, options)


def is_clean_parse_sql(column: str) -> str:
    """Return a SQL predicate for whether :func:`read_json` fully parsed a single non-null value."""
    return f"({column}.closed IS NOT NULL AND {column}.fault IS NULL AND {column}.value IS NOT NULL)"


def read_object(text: Column | str) -> Column:
    """Parse ``text`` with an empty schema, which succeeds for any one well-formed JSON object."""
    return read_json(text, StructType())


def json_kind(value: Column | str) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.create_map(
        *[F.lit(type_name) for pair in _JSON_KINDS.items() for type_name in pair]
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))
