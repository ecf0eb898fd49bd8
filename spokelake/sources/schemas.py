"""Declared schemas and the text formats used to parse source values."""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CORRUPT_RECORD_COLUMN = "Corrupted"
"""The column that holds the raw text of a corrupt record. It is null for valid records."""

_ATOMIC_TYPES = (
    NumericType,
    StringType,
    BooleanType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a schema file is missing or cannot be used to read records."""


@dataclass(frozen=True)
class TextFormats:
    """A source's timestamp, date and null formats. Uses Spark patterns; ``yy`` is 2000 to 2099."""

    timestamp: str = "M/d/yyyy h:mm:ss a"
    date: str = "yyyy-MM-dd"
    null_token: str = "NULL"
    """Applies to CSV only. In JSON, only the ``null`` literal is null."""
    zoned: bool = False
    """Whether timestamps have a UTC offset. If so they are read as instants, otherwise as NTZ."""

    def reader_options(self) -> dict[str, str]:
        return {
            "mode": "PERMISSIVE",
            "timestampFormat": self.timestamp,
            "timestampNTZFormat": self.timestamp,
            "dateFormat": self.date,
            "timeZone": "UTC",
            "enableDateTimeParsingFallback": "false",
        }


def parse_schema(text: str, name: str = "schema") -> StructType:
    """Parse a struct from ``text`` in Spark's JSON schema format.

    Raises :class:`SchemaError` if it is malformed, is not a struct, or has no usable fields.
    """
    try:
        schema_json = json.loads(text, object_hook=_reject_user_defined_types)
        if schema_json["type"] != "struct":
            raise ValueError(f"its top level is {schema_json['type']!r}, not a struct")
        schema = StructType.fromJson(schema_json)
    except (ValueError, TypeError, KeyError, AttributeError, AssertionError) as error:
        raise SchemaError(f"{name} is no valid schema: {error}") from error
    field_names = [
        field.name.lower() for field in schema if field.name != CORRUPT_RECORD_COLUMN
    ]
    if (
        not field_names
        or len({*field_names, CORRUPT_RECORD_COLUMN.lower()}) != len(field_names) + 1
    ):
        raise SchemaError(
            f"{name} is no valid schema: it needs fields with distinct names"
        )
    return schema


def _reject_user_defined_types(node: dict) -> dict:
    # Loading a user-defined type would import an arbitrary Python class named in the file.
    if node.get("type") == "udt":
        raise ValueError("user-defined types are not accepted")
    return node


def is_flat_schema(schema: StructType) -> bool:
    """Return whether every field has an atomic type, as in a CSV file."""
    return all(isinstance(field.dataType, _ATOMIC_TYPES) for field in schema)


def parse_valid_schemas(schema_texts: dict[str, str]) -> dict[str, StructType]:
    """Parse schema files keyed by name, returning only the valid, flat schemas."""
    valid_schemas = {}
    for name, text in schema_texts.items():
        with suppress(SchemaError):
            valid_schemas[name] = parse_schema(text, name)
    return {
        name: schema for name, schema in valid_schemas.items() if is_flat_schema(schema)
    }


def record_type(schema: StructType, formats: TextFormats) -> StructType:
    """Return the read schema: all fields made nullable, without the corrupt record column."""
    return _to_read_type(
        StructType([f for f in schema if f.name != CORRUPT_RECORD_COLUMN]),
        formats.zoned,
    )


def _to_read_type(data_type: DataType, zoned: bool) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _to_read_type(f.dataType, zoned)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_read_type(data_type.elementType, zoned))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _to_read_type(data_type.valueType, zoned))
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return TimestampType() if zoned else TimestampNTZType()
    return data_type


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_paths(struct: StructType) -> list[str]:
    """Return the dotted path of every field, including nested fields."""
    paths = []
    for field in struct:
        paths.append(field.name)
        if isinstance(field.dataType, StructType):
            paths += [
                f"{field.name}.{path}" for path in get_field_paths(field.dataType)
            ]
    return paths
