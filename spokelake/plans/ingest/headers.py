"""Detect trip files whose header doesn't match the schema, and parse them by column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import TRIP_COLUMNS, CSV_TRIP_FEED, TRIP_SCHEMA, open_lake
from spokelake.functions.columns import typed_literal
from spokelake.functions.text import parse_header_names, split_csv_fields
from spokelake.operators.frames import union_all
from spokelake.operators.lookup import LookupTable
from spokelake.operators.split import is_bad
from spokelake.sources.csv_lines import is_header, parse_csv
from spokelake.sources.tables import read_table


def _expected_columns() -> Column:
    return typed_literal(TRIP_COLUMNS, "array<string>")


def _has_expected_column(header_names: Column | str) -> Column:
    return F.arrays_overlap(header_names, _expected_columns())


def _header_names() -> Column:
    """Return the column names in a header line, or null for any other line.

    A filter alone is not enough: Spark evaluates common subexpressions for every row up front.
    """
    return F.when(is_header(), parse_header_names("line"))


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(is_header()).select("file_id", _header_names().alias("names"))


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the trip columns, ignoring case, whitespace and quotes."""
    header_names = F.col("names")
    match_status = (
        F.when(header_names == _expected_columns(), "match")
        .when(
            F.array_sort(header_names) == F.array_sort(_expected_columns()), "reordered"
        )
        .when(_has_expected_column(header_names), "different")
        .otherwise("no_header")
    )
    extra_columns = F.filter(
        header_names, lambda name: ~F.array_contains(_expected_columns(), name)
    )
    return _extract_headers(lines).select(
        "file_id",
        match_status.alias("verdict"),
        F.size(header_names).alias("field_count"),
        F.array_join(F.array_except(_expected_columns(), header_names), ",").alias(
            "missing_columns"
        ),
        F.array_join(extra_columns, ",").alias("extra_columns"),
    )


def parse_records_by_header(lines: DataFrame) -> DataFrame:
    """Parse trip records, mapping each column to the first header field with the same name.

    Missing columns are null and extra fields are ignored. A file whose first line contains no trip
    column name is treated as headerless and parsed by position, including that line. Only files
    with a non-standard header are looked up and reordered; all other lines are parsed as is.
    """
    mismatched_headers = _extract_headers(lines).filter(
        _has_expected_column("names") & (F.col("names") != _expected_columns())
    )
    field_indices = F.transform(
        _expected_columns(),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    layouts = LookupTable.of(
        mismatched_headers.select(
            "file_id", field_indices.alias("places"), F.size("names").alias("width")
        )
    )

    data_lines = lines.filter(
        ~F.coalesce(_has_expected_column(_header_names()), F.lit(False))
    )
    has_layout = F.col("places").isNotNull()
    lines_with_layout = layouts.join(data_lines, "file_id").withColumn(
        "fields", F.when(has_layout, split_csv_fields("line"))
    )
    reordered_line = F.array_join(
        F.transform("places", lambda index: F.get("fields", index)), ",", ""
    )
    # Append an extra field if the field count is wrong, so the line is flagged as corrupt but its
    # values are preserved.
    extra_field = F.when(F.size("fields") != F.col("width"), ",").otherwise("")
    csv_line = F.when(has_layout, F.concat(reordered_line, extra_field)).otherwise(
        F.col("line")
    )
    return parse_csv(
        lines_with_layout,
        TRIP_SCHEMA,
        CSV_TRIP_FEED.formats,
        ["file_id", "line_no"],
        csv_line,
    )


def csv_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Find the trip files where positional parsing would silently populate the wrong columns."""
    return check_headers(read_table(spark, source, "trip_lines"))


def trip_ingest_by_header(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish trip files whose columns were reordered, dropped or added; return all records."""
    records = parse_records_by_header(read_table(spark, source, "trip_lines"))
    published_df = union_all(open_lake(spark, root).publish(records, "tripdata"))
    return published_df.select(
        "file_id", "line_no", is_bad().alias("is_bad"), *TRIP_COLUMNS
    )
