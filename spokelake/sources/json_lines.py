"""Parse typed records from JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spokelake.functions.text import is_blank
from spokelake.sources.json_text import is_clean_parse_sql, read_json, read_object
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN, TextFormats, record_type


def parse_json_lines(
    lines: DataFrame,
    schema: StructType,
    formats: TextFormats,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Parse each ``line`` into one record per JSON object.

    The result has the ``keep`` columns, the schema's fields and the corrupt record column. Keys are
    matched by exact name. An object with a field that fails type conversion is marked corrupt but
    retains its other fields. An array of valid objects yields one record per object, with a 0-based
    ``record_no`` that ``keep`` may include. Any other non-blank line yields one corrupt record with
    all fields null.
    """
    read_schema = record_type(schema, formats)
    is_array = F.expr(r"line NOT LIKE '{%' AND line RLIKE '^[ \t]*\\['")
    record_ok = is_clean_parse_sql("_one")
    array_ok = is_clean_parse_sql("_many")
    parsed = (
        lines.filter(~is_blank("line"))
        .withColumn("_one", F.when(~is_array, read_json("line", read_schema, formats)))
        .withColumn(
            "_many",
            F.when(is_array, read_json("line", ArrayType(read_schema), formats)),
        )
        .withColumn("_object", F.when(F.expr(f"NOT {record_ok}"), read_object("line")))
    )
    records_expr = f"""CASE
        WHEN {record_ok} THEN array(struct(_one.value AS value, NULL AS fault))
        WHEN {array_ok} AND forall(_many.value, item -> item IS NOT NULL)
            THEN transform(_many.value, item -> struct(item AS value, NULL AS fault))
        ELSE array(struct(if({is_clean_parse_sql("_object")}, _one.value, NULL) AS value, line AS fault))
    END"""
    # posexplode blocks predicate pushdown, so downstream filters never cause a line to be reparsed.
    exploded = parsed.selectExpr(
        "*", f"posexplode({records_expr}) AS (record_no, _record)"
    )
    return exploded.select(
        *keep, "_record.value.*", F.expr(f"_record.fault AS {CORRUPT_RECORD_COLUMN}")
    )
