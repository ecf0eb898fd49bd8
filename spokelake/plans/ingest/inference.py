"""Schema inference from raw records, for file layouts delivered without a usable schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from spokelake import storage
from spokelake.bikeshare import APP_TRIP_FEED, CSV_TRIP_FEED, open_lake
from spokelake.functions.text import (
    parse_field_value,
    parse_header_names,
    is_blank,
    split_csv_fields,
)
from spokelake.operators.lookup import LookupTable
from spokelake.sinks.lake import STATE, Lake, to_path_segment
from spokelake.sources.csv_lines import is_header
from spokelake.sources.json_text import is_clean_parse_sql, json_kind, read_json
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN, TextFormats
from spokelake.sources.tables import read_table
from spokelake.workspace import materialize

# Narrowest first: a field gets the first type that matches MIN_TYPE_MATCH_PERCENT of its values.
FIELD_TYPES = {
    "integer": IntegerType(),
    "long": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "date": DateType(),
}
MIN_TYPE_MATCH_PERCENT = 90
MIN_PRESENCE_PERCENT = 5


def _type_match_counts(formats: TextFormats) -> list[Column]:
    """Return aggregates that count the non-null values and the values castable to each type.

    Expects a ``text`` column, with ``is_whole`` and ``is_number`` flagging integer and numeric literals.
    """
    text = F.col("text")

    def matches_datetime_format(pattern: str) -> Column:
        # Failed parses are slow, so only parse text that starts like a date.
        parsed = F.try_to_timestamp(text, F.lit(pattern))
        return F.when(text.rlike(r"^\d+[^\d.]\d+\D\d"), parsed).isNotNull()

    def matches_integral_type(type_name: str) -> Column:
        return F.when(F.col("is_whole"), text.try_cast(type_name)).isNotNull()

    type_checks = {
        "integer": matches_integral_type("int"),
        "long": matches_integral_type("long"),
        "double": F.col("is_number"),
        "timestamp": matches_datetime_format(formats.timestamp),
        "date": matches_datetime_format(formats.date),
    }
    match_counts = [F.count_if(type_checks[name]).alias(name) for name in FIELD_TYPES]
    return [F.count(text).alias("value_count"), *match_counts]


def _with_inferred_types(fields_df: DataFrame) -> DataFrame:
    value_count = F.coalesce("value_count", F.lit(0))
    candidates = [
        F.when(
            (value_count > 0)
            & (F.col(name) * 100 >= value_count * MIN_TYPE_MATCH_PERCENT),
            F.struct(
                F.lit(name).alias("type"), (value_count - F.col(name)).alias("misfits")
            ),
        )
        for name in FIELD_TYPES
    ]
    first_match = F.coalesce(*candidates)
    return fields_df.select(
        "schema_name",
        "position",
        "field_name",
        F.coalesce(first_match["type"], F.lit("string")).alias("field_type"),
        value_count.alias("value_count"),
        F.coalesce(first_match["misfits"], F.lit(0)).alias("misfit_count"),
    )


def infer_csv_fields(lines: DataFrame, formats: TextFormats) -> DataFrame:
    """Infer fields per ``schema_name``, taking names from the most frequent header and types by position.

    Header ties are broken lexicographically. Records whose field count differs from the header's are ignored.
    """
    header_counts_df = lines.filter(is_header()).groupBy("schema_name", "line").count()
    top_header = F.min(F.struct((-F.col("count")).alias("rarity"), "line"))["line"]
    headers = LookupTable.of(
        header_counts_df.groupBy("schema_name").agg(
            parse_header_names(top_header).alias("names")
        )
    )
    widths = headers.derive(
        lambda df: df.select("schema_name", F.size("names").alias("width"))
    )

    records = widths.join(
        lines.filter(~is_header() & ~is_blank("line")), "schema_name", "inner"
    )
    fields = F.filter(
        F.array(split_csv_fields("line")),
        lambda tokens: F.size(tokens) == F.col("width"),
    )
    exploded_df = records.select(
        "schema_name", F.posexplode(F.flatten(fields)).alias("place", "field")
    )
    text_df = exploded_df.withColumn(
        "text", parse_field_value(F.col("field"), formats.null_token)
    )
    values_df = text_df.withColumns(
        {
            "is_whole": F.col("text").rlike(r"^[+-]?\d+\z"),
            "is_number": F.col("text").rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z"),
        }
    )
    counts_df = values_df.groupBy("schema_name", "place").agg(
        *_type_match_counts(formats)
    )
    names_df = headers.rows.select(
        "schema_name", F.posexplode("names").alias("place", "field_name")
    )
    joined_df = names_df.join(counts_df, ["schema_name", "place"], "left")
    return _with_inferred_types(joined_df.withColumn("position", F.col("place") + 1))


def infer_json_fields(lines: DataFrame, formats: TextFormats) -> DataFrame:
    """Infer fields per ``schema_name`` from the keys that meet ``MIN_PRESENCE_PERCENT``, ordered by name."""
    parsed_df = lines.select(
        "schema_name", read_json("line", VariantType()).alias("parsed")
    )
    items_sql = (
        "coalesce(try_cast(parsed.value AS array<variant>), array(parsed.value))"
    )
    maps_sql = f"transform({items_sql}, item -> try_cast(item AS map<string,variant>))"
    valid_maps_sql = (
        "filter(array(maps), found -> forall(found, item -> item IS NOT NULL))"
    )
    objects_df = parsed_df.selectExpr(
        "schema_name",
        f"explode(array(if({is_clean_parse_sql('parsed')}, {maps_sql}, NULL))) AS maps",
    ).selectExpr("schema_name", f"explode(flatten({valid_maps_sql})) AS object")
    # Emit one extra null-key sentinel row per object, so the same aggregation also counts objects.
    entries_sql = (
        "concat(array(struct(NULL AS key, NULL AS value)), map_entries(object))"
    )
    entries_df = objects_df.selectExpr(
        "schema_name", f"inline({entries_sql}) AS (field_name, value)"
    )
    values_df = entries_df.withColumns(
        {
            "text": F.col("value").try_cast("string"),
            "is_whole": F.schema_of_variant("value") == "BIGINT",
            "is_number": F.col("value").isNotNull() & (json_kind("value") == "number"),
        }
    )
    counts_df = materialize(
        values_df.groupBy("schema_name", "field_name").agg(
            F.count("*").alias("present"), *_type_match_counts(formats)
        )
    )
    is_key = F.col("field_name").isNotNull()
    totals_df = counts_df.filter(~is_key).select(
        "schema_name", F.col("present").alias("objects")
    )
    fields_df = LookupTable.of(totals_df).join(counts_df.filter(is_key), "schema_name")
    fields_df = fields_df.filter(
        F.col("present") * 100 >= F.col("objects") * MIN_PRESENCE_PERCENT
    )
    position = F.row_number().over(
        Window.partitionBy("schema_name").orderBy("field_name")
    )
    return _with_inferred_types(fields_df.withColumn("position", position))


def write_schema_drafts(fields_df: DataFrame, lake: Lake) -> None:
    """Write each draft schema to ``state/schema_drafts/<channel>/``, separate from the active schemas."""
    sorted_fields = F.array_sort(
        F.collect_list(F.struct("position", "field_name", "field_type"))
    )
    drafts_df = fields_df.groupBy("channel", "schema_name").agg(sorted_fields)
    for channel, schema_name, fields in drafts_df.toLocalIterator():
        schema = StructType()
        for field in fields:
            schema.add(
                field.field_name, FIELD_TYPES.get(field.field_type, StringType())
            )
        # Escaped names never contain "+", so the file names for "x" and "x.json" cannot collide.
        file_name = to_path_segment(schema_name) + (
            "" if schema_name.endswith(".json") else "+.json"
        )
        path = lake.folder(STATE, "schema_drafts", channel, file_name)
        storage.write_text(
            lake.spark, path, schema.add(CORRUPT_RECORD_COLUMN, StringType()).json()
        )


def schema_inference(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Infer and write a draft schema for each trip file layout; return the inferred fields."""
    csv_df = infer_csv_fields(
        read_table(spark, source, CSV_TRIP_FEED.source), CSV_TRIP_FEED.formats
    )
    json_df = infer_json_fields(
        read_table(spark, source, APP_TRIP_FEED.source), APP_TRIP_FEED.formats
    )
    fields_df = materialize(
        csv_df.selectExpr("'csv' AS channel", "*").union(
            json_df.selectExpr("'json' AS channel", "*")
        )
    )
    write_schema_drafts(fields_df, open_lake(spark, root))
    return fields_df
