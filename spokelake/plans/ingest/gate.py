"""Data quality gate that publishes a file only if its bad record rate is within a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import parse_csv_trips, open_lake
from spokelake.functions.text import is_blank
from spokelake.operators.frames import count_rows_by_key
from spokelake.operators.lookup import LookupTable
from spokelake.operators.split import is_bad, split
from spokelake.sinks.lake import CANONICAL, HELD, Lake
from spokelake.sources.csv_lines import is_header
from spokelake.sources.tables import read_table
from spokelake.workspace import cached, run_concurrently

MAX_BAD_PERCENT = 5


def publish_passing_files(
    lines: DataFrame,
    lake: Lake,
    max_bad_percent: int = MAX_BAD_PERCENT,
    name: str = "tripdata",
) -> DataFrame:
    """Publish files that pass the quality check and write the others' raw lines to the held zone.

    A high bad record rate usually means the column layout is wrong, so even the records that did
    parse can't be trusted. Returns each file's decision and its canonical, error and held counts.
    """
    with cached(
        parse_csv_trips(lines, ["file_id", "line_no", "load_period"])
    ) as records:
        exceeds_threshold = 100 * F.count_if(is_bad()) > max_bad_percent * F.count("*")
        check_results = records.groupBy("file_id").agg(exceeds_threshold.alias("held"))
        held_files = LookupTable.of(check_results.filter("held").select("file_id"))
        valid_df, invalid_df = split(held_files.join(records, "file_id", "left_anti"))
        held_lines = held_files.join(
            lines.filter(~is_header() & ~is_blank("line")), "file_id", "left_semi"
        )
        canonical_df, error_df, held_df = run_concurrently(
            lake.spark,
            lambda: lake.write(valid_df, CANONICAL, name),
            lambda: lake.quarantine(invalid_df, name),
            lambda: lake.write(held_lines, HELD, name),
        )

    row_counts = count_rows_by_key(
        lines,
        ["file_id"],
        canonical_rows=canonical_df,
        error_rows=error_df,
        held_rows=held_df,
    )
    decision = (
        F.when(F.col("held_rows") > 0, "held")
        .when(F.col("canonical_rows") + F.col("error_rows") > 0, "published")
        .otherwise("empty")
    )
    return row_counts.select(
        "file_id",
        decision.alias("decision"),
        "canonical_rows",
        "error_rows",
        "held_rows",
    )


def quality_gated_publish(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Hold back whole trip files with more than 5 percent bad records, and publish the rest."""
    return publish_passing_files(
        read_table(spark, source, "trip_lines"), open_lake(spark, root)
    )
