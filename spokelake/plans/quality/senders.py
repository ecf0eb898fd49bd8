"""Profile the actual schema and formatting of trip files, regardless of what senders declare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake.bikeshare import TRIP_COLUMNS, CSV_TRIP_FEED
from spokelake.functions.columns import typed_literal
from spokelake.functions.text import (
    unquote_field,
    is_blank,
    split_csv_fields,
    trim_blanks,
)
from spokelake.operators.frames import union_all
from spokelake.operators.split import is_bad
from spokelake.sources.csv_lines import is_header
from spokelake.sources.schemas import parse_valid_schemas
from spokelake.sources.tables import RawTables, read_table


def find_best_fitting_schemas(
    lines_df: DataFrame, schemas: dict[str, StructType]
) -> DataFrame:
    """For each CSV file with records, find the schema that yields the most valid records.

    Ties go to the file's declared schema, then to the first by name. ``named_good_rows`` is null if
    the declared schema isn't in ``schemas``; ``best_schema`` is null if no schema fits any record.
    """
    file_key = ["file_id", "schema_name"]
    parse_results_df = union_all(
        CSV_TRIP_FEED.records(
            lines_df, schema, [F.struct(*file_key).alias("_file")]
        ).select("_file.*", F.lit(name).alias("tried"), is_bad().alias("is_bad"))
        for name, schema in schemas.items()
    )
    scores_df = parse_results_df.groupBy(*file_key, "tried").agg(
        F.count("*").alias("records"), F.count_if(~F.col("is_bad")).alias("good")
    )
    is_declared = F.col("tried") == F.col("schema_name")
    best_schema = F.min_by("tried", F.struct(-F.col("good"), ~is_declared, "tried"))
    return scores_df.groupBy(*file_key).agg(
        F.max("records").alias("record_count"),
        F.max(F.when(is_declared, F.col("good"))).alias("named_good_rows"),
        F.when(F.max("good") > 0, best_schema).alias("best_schema"),
        F.max("good").alias("best_good_rows"),
    )


def profile_field_formats(lines_df: DataFrame) -> DataFrame:
    """Count padded, quoted, null-token and empty fields per month and column. Only CSV records
    with 15 fields are included."""
    records_df = lines_df.filter(~is_header() & ~is_blank("line"))
    raw_value = F.col("written")
    fields_df = records_df.select(
        "load_period", F.explode(F.array(split_csv_fields("line"))).alias("fields")
    )
    cells_df = fields_df.filter(F.size("fields") == len(TRIP_COLUMNS)).select(
        "load_period", F.posexplode("fields").alias("place", "written")
    )
    # Only fields that start with a quote need unquoting; for the rest, trimming is enough.
    trimmed = F.col("trimmed")
    is_quoted = trimmed.startswith('"')
    text = F.when(is_quoted, unquote_field(raw_value)).otherwise(trimmed)
    counts_df = (
        cells_df.withColumn("trimmed", trim_blanks(raw_value))
        .groupBy("load_period", "place")
        .agg(
            F.count("*").alias("field_count"),
            F.count_if(raw_value != trimmed).alias("padded"),
            F.count_if(is_quoted).alias("quoted"),
            F.count_if(text == CSV_TRIP_FEED.formats.null_token).alias("null_tokens"),
            F.count_if(trimmed == "").alias("empty"),
        )
    )
    column_name = F.get(typed_literal(TRIP_COLUMNS, "array<string>"), "place").alias(
        "column_name"
    )
    return counts_df.select("load_period", column_name, *counts_df.columns[2:])


def schema_fit_report(spark: SparkSession, source: str) -> DataFrame:
    """Find the stored schema that best fits each trip file, as the declared one may be wrong."""
    raw_tables = RawTables(spark, source)
    return find_best_fitting_schemas(
        raw_tables.deliveries(CSV_TRIP_FEED),
        parse_valid_schemas(raw_tables.schema_texts()),
    )


def csv_spelling_census(spark: SparkSession, source: str) -> DataFrame:
    """Report how often each column uses padding, quoting and the null token, per month."""
    return profile_field_formats(read_table(spark, source, "trip_lines"))
