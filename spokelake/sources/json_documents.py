"""Parse typed records from JSON documents that hold their records in an array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from spokelake.functions.columns import quoted
from spokelake.sources.json_text import is_clean_parse_sql, read_json, read_object
from spokelake.sources.schemas import (
    CORRUPT_RECORD_COLUMN,
    SchemaError,
    TextFormats,
    record_type,
    build_struct,
)

LISTED = "listed"
EMPTY = "empty"
MISTYPED = "mistyped"
UNPARSEABLE = "unparseable"


def get_records_field(schema: StructType) -> StructField:
    """Return the field holding a document's records: the only top-level array of structs."""
    array_fields = [
        field
        for field in schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, StructType)
    ]
    if len(array_fields) != 1:
        raise SchemaError(
            "a document schema needs exactly one top-level array of structs"
        )
    return array_fields[0]


def read_documents(
    documents: DataFrame, schema: StructType, formats: TextFormats
) -> DataFrame:
    """Parse each ``body``, adding the document-level fields, ``elements`` and ``status``.

    Each element is a struct of its typed ``value`` and a ``fault``, which holds the element's raw
    JSON if any field failed type conversion. The status is ``listed``, ``empty`` (no elements),
    ``mistyped`` (an object that does not match the schema) or ``unparseable``.

    Most documents parse in a single pass. The rest fall back to per-element parsing, so that one
    corrupt element does not invalidate the others.
    """
    document_type = record_type(schema, formats)
    records_field = get_records_field(document_type)
    document_fields = [
        field for field in document_type if field.name != records_field.name
    ]
    raw_records_field = StructField(records_field.name, ArrayType(StringType()))
    fallback_type = StructType([*document_fields, raw_records_field])

    typed_ok = is_clean_parse_sql("_whole")
    fallback_ok = is_clean_parse_sql("_outline")
    records_col = quoted(records_field.name)
    # A non-object element nulls the whole array in the typed parse. Only then can an element be a
    # JSON string, which the fallback parse unquotes, so the variant parse restores its quotes.
    has_non_object_elements = F.expr(
        f"{fallback_ok} AND _whole.value.{records_col} IS NULL"
    )
    raw_elements = F.expr(
        f"""zip_with(_outline.value.{records_col}, coalesce(_untyped.value.{records_col}, array()),
            (text, item) -> if(startswith(to_json(item), '"'), to_json(item), text))"""
    )
    parse_attempts = F.transform(
        raw_elements,
        lambda text: F.struct(
            read_json(text, records_field.dataType.elementType, formats).alias(
                "parsed"
            ),
            text.alias("text"),
        ),
    )
    elements_expr = f"""CASE
        WHEN {typed_ok} THEN
            transform(_whole.value.{records_col}, item -> struct(item AS value, NULL AS fault))
        WHEN {fallback_ok} THEN transform(_attempts, tried -> struct(
            tried.parsed.value AS value, if({is_clean_parse_sql("tried.parsed")}, NULL, tried.text) AS fault))
    END AS elements"""
    field_exprs = [
        f"CASE WHEN {typed_ok} THEN _whole.value.{name} WHEN {fallback_ok} THEN _outline.value.{name} END"
        f" AS {name}"
        for name in (quoted(field.name) for field in document_fields)
    ]
    status_expr = f"""CASE
        WHEN {typed_ok} OR {fallback_ok} THEN if(
            coalesce(size(_whole.value.{records_col}), size(_outline.value.{records_col})) > 0,
            '{LISTED}', '{EMPTY}')
        WHEN {is_clean_parse_sql("_object")} THEN '{MISTYPED}'
        ELSE '{UNPARSEABLE}'
    END AS status"""

    def when_not(condition: str, value: Column) -> Column:
        return F.when(F.expr(f"NOT ({condition})"), value)

    return (
        documents.withColumn("_whole", read_json("body", document_type, formats))
        .withColumn(
            "_outline", when_not(typed_ok, read_json("body", fallback_type, formats))
        )
        .withColumn(
            "_untyped",
            F.when(has_non_object_elements, _read_as_variants(records_field.name)),
        )
        .withColumn("_attempts", parse_attempts)
        .withColumn(
            "_object", when_not(f"{typed_ok} OR {fallback_ok}", read_object("body"))
        )
        .selectExpr(
            *map(quoted, documents.columns), *field_exprs, elements_expr, status_expr
        )
    )


def explode_variant_elements(
    documents: DataFrame, field_name: str, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and each ``element`` as a variant. Skip unparseable documents."""
    elements_expr = f"if({is_clean_parse_sql('_untyped')}, _untyped.value.{quoted(field_name)}, NULL)"
    parsed = documents.withColumn("_untyped", _read_as_variants(field_name))
    return parsed.selectExpr(*keep, f"explode({elements_expr}) AS element")


def _read_as_variants(field_name: str) -> Column:
    return read_json("body", build_struct(**{field_name: ArrayType(VariantType())}))


def parse_documents(
    documents: DataFrame,
    schema: StructType,
    formats: TextFormats,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per element: the ``keep`` columns, its fields and the corrupt record column.

    A document that cannot be parsed yields one corrupt record, with all fields null and its body in
    the corrupt record column. A null element is valid. ``keep`` may include document-level fields
    and ``element_no``, the element's 1-based position.
    """
    records_expr = f"""if(status IN ('{MISTYPED}', '{UNPARSEABLE}'),
        array(struct(NULL AS value, body AS fault)), elements)"""
    return (
        read_documents(documents, schema, formats)
        .selectExpr("*", f"posexplode({records_expr}) AS (_place, _element)")
        .withColumn("element_no", F.expr("_place + 1"))
        .select(
            *keep,
            "_element.value.*",
            F.expr(f"_element.fault AS {CORRUPT_RECORD_COLUMN}"),
        )
    )
