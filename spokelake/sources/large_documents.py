"""Parse typed records from JSON documents that are too large for a single task.

The values in a document's containers are extracted in parallel, then validated and parsed
individually. The remaining skeleton (the ``outline`` column) is small. It is used to check that the
document is well formed and to locate the records array.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from spokelake.operators.frames import union_all
from spokelake.operators.lookup import LookupTable
from spokelake.sources.json_chunks import FILE_ID, split_json_values, read_fragments
from spokelake.sources.json_documents import get_records_field
from spokelake.sources.json_text import is_clean_parse_sql, read_json, read_object
from spokelake.sources.schemas import (
    CORRUPT_RECORD_COLUMN,
    TextFormats,
    record_type,
    build_struct,
)
from spokelake.workspace import materialize

CHUNK_BYTES = 2**20
MAX_VALUE_BYTES = 64 * 2**20

_JSON_WHITESPACE = " \t\r\n"
_IS_ITEM = "cut IN (',', ']', '}')"
# Upper bound on the bytes that a container's placeholder adds to the skeleton.
_PLACEHOLDER_BYTES = 40


def scan_large_documents(
    spark: SparkSession,
    path: str,
    schema: StructType,
    formats: TextFormats = TextFormats(),
    chunk_bytes: int = CHUNK_BYTES,
    largest_value_bytes: int = MAX_VALUE_BYTES,
) -> DataFrame:
    """Read the valid and corrupt elements of the files under ``path``.

    The elements match those from parsing each file whole, and include ``uri`` and ``element_no``. A
    file that is not a JSON object, or whose records field is not an array, yields only one corrupt
    record, with the file and the error in the corrupt record column. The same applies if a value or
    the skeleton exceeds ``largest_value_bytes``, which is how a missing quote or bracket shows up.
    Other document-level fields are not read.
    """
    records_field = get_records_field(record_type(schema, formats))
    boundary_rows, inner_rows = split_json_values(
        read_fragments(spark, path), chunk_bytes
    )
    binary_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_metadata = binary_files.selectExpr(
        FILE_ID, "_metadata.file_path AS uri", "length"
    )
    size_checks = LookupTable.of(
        _check_size_limits(boundary_rows, file_metadata, largest_value_bytes)
    )
    files_within_limit = size_checks.derive(lambda df: df.filter("fits").select("file"))
    merged = _trim_whitespace(
        _merge_chunk_boundaries(
            files_within_limit.join(boundary_rows, "file", "left_semi")
        )
    )
    outer_rows = merged.filter(f"NOT {_IS_ITEM}")
    items = merged.filter(_IS_ITEM)
    inner_rows = _trim_whitespace(inner_rows.select(items.columns))
    skeletons = _build_skeletons(
        outer_rows,
        items.unionByName(files_within_limit.join(inner_rows, "file", "left_semi")),
    )
    files = LookupTable.of(
        _validate_files(
            size_checks.rows.join(skeletons, "file", "left"), records_field.name
        )
    )

    parsed_element = read_json("text", records_field.dataType.elementType, formats)
    valid_files = files.derive(lambda df: df.filter("fault IS NULL").drop("fault"))
    elements = (
        valid_files.join(
            items.union(inner_rows).filter("text != ''"), ["file", "container"], "inner"
        )
        .select("*", F.explode(F.array(parsed_element)).alias("parsed"))
        .selectExpr(
            "uri",
            "piece - opening AS element_no",
            "parsed.value.*",
            f"if({is_clean_parse_sql('parsed')} OR text = 'null', NULL, text) AS {CORRUPT_RECORD_COLUMN}",
        )
    )
    rejected_files = files.rows.filter("fault IS NOT NULL")
    return union_all(
        [
            elements,
            rejected_files.selectExpr(
                "uri", f"concat(uri, ': ', fault) AS {CORRUPT_RECORD_COLUMN}"
            ),
        ]
    )


def _check_size_limits(
    boundary_rows: DataFrame, file_metadata: DataFrame, max_bytes: int
) -> DataFrame:
    """Return each ``file``, its ``uri``, and whether all text to reassemble ``fits`` the limit."""
    # Items contained in a single chunk are small, so they only count towards the total size.
    segment_sizes = boundary_rows.groupBy("file", "piece").agg(
        F.expr("sum(octet_length(text) + length(cut)) AS bytes"),
        F.max("cut").alias("cut"),
        F.max("chunk_end").alias("chunk_end"),
    )
    file_sizes = segment_sizes.groupBy("file").agg(
        F.expr("max(chunk_end) AS total"),
        F.expr("max(bytes) AS longest"),
        F.expr(
            f"sum(bytes + {_PLACEHOLDER_BYTES}) FILTER (WHERE NOT {_IS_ITEM}) AS outline"
        ),
    )
    return file_sizes.join(file_metadata, "file").selectExpr(
        "file",
        "uri",
        f"greatest(longest, outline) <= {max_bytes} AS fits",
        f"length - total IN (0, {len(codecs.BOM_UTF8)}) AS ends_in_comma",
    )


def _concat_text_ordered_by(order_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, "text")))["text"], ""
    )


def _merge_chunk_boundaries(boundary_rows: DataFrame) -> DataFrame:
    """Merge into one materialized row per ``piece``, shuffling at most two rows per chunk."""
    edge_groups = boundary_rows.filter("at_edge").groupBy("file", "piece", "container")
    merged = edge_groups.agg(
        _concat_text_ordered_by("chunk").alias("text"), F.max("cut").alias("cut")
    )
    return materialize(
        merged.union(boundary_rows.filter("NOT at_edge").select(merged.columns))
    )


def _trim_whitespace(segments: DataFrame) -> DataFrame:
    return segments.withColumn("text", F.btrim("text", F.lit(_JSON_WHITESPACE)))


def _build_skeletons(outer_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Build each file's skeleton (``outline``), which is well formed if and only if the file is.

    The skeleton combines ``outer_rows`` with a placeholder for each container of ``items``. An
    array is reduced to its ``container`` index and opening ``piece``, and an object is left empty.
    """
    as_value = read_object(F.concat(F.lit('{"item":'), "text", F.lit("}")))
    as_member = read_object(F.concat(F.lit("{"), "text", F.lit("}")))
    items = items.select("*", F.explode(F.array(as_value)).alias("as_value"))
    items = items.withColumn(
        "as_member", F.when(~F.expr(is_clean_parse_sql("as_value")), as_member)
    )
    containers = items.groupBy("file", "container").agg(
        F.expr("min(piece) - 1 AS opening"),
        F.expr("char(max(ascii(cut))) AS closer"),
        F.expr(f"every({is_clean_parse_sql('as_value')}) AS has_values"),
        F.expr(
            f"every({is_clean_parse_sql('as_member')} AND text != '') AS has_members"
        ),
        F.expr("count(*) = 1 AND every(text = '') AS is_empty"),
    )
    placeholder_expr = """CASE
        WHEN closer = ']' AND (has_values OR is_empty) THEN concat(container, ',', opening, ']')
        WHEN closer = '}' AND (has_members OR is_empty) THEN '}'
        ELSE '?' END"""
    outer_rows = outer_rows.selectExpr("file", "piece", "concat(text, cut) AS text")
    skeleton_parts = outer_rows.union(
        containers.selectExpr("file", "opening + 1", placeholder_expr)
    )
    skeletons = skeleton_parts.groupBy("file").agg(
        _concat_text_ordered_by("piece").alias("text")
    )
    return skeletons.selectExpr("file", "left(text, length(text) - 1) AS outline")


def _validate_files(files: DataFrame, field_name: str) -> DataFrame:
    """Return each file's error (``fault``), or its records array's ``container`` and ``opening``."""
    parsed_skeleton = read_json(
        "outline", build_struct(**{field_name: ArrayType(LongType())})
    )
    error_expr = f"""CASE WHEN NOT fits THEN 'a value is too large, or never ends'
        WHEN ends_in_comma OR NOT {is_clean_parse_sql("whole")} THEN 'it is no well-formed JSON object'
        WHEN NOT {is_clean_parse_sql("located")} THEN 'its listing is no array' END AS fault"""
    array_location = F.col("located.value")[field_name]
    return files.withColumns(
        {"whole": read_object("outline"), "located": parsed_skeleton}
    ).select(
        "file",
        "uri",
        F.expr(error_expr),
        F.get(array_location, 0).alias("container"),
        F.get(array_location, 1).alias("opening"),
    )
