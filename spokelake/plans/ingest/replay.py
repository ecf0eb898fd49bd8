"""Reprocessing of quarantined trip lines with lenient parsing rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import (
    TRIP_COLUMNS,
    CSV_TRIP_FEED,
    TRIP_SCHEMA,
    parse_csv_trips,
    open_lake,
)
from spokelake.functions.columns import typed_literal
from spokelake.functions.text import unquote_field, split_csv_fields
from spokelake.functions.times import parse_timestamp
from spokelake.operators.frames import repartition_across_cores, union_all
from spokelake.operators.split import good_records
from spokelake.sinks.lake import Lake, PartitionedSplit
from spokelake.sources.csv_lines import parse_csv
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN
from spokelake.sources.tables import read_table
from spokelake.workspace import materialize

# Alternative timestamp formats and null tokens seen in upstream deliveries.
LENIENT_TIMESTAMP_FORMATS = ("M/d/yy H:mm", "M/d/yyyy H:mm[:ss]", "yyyy-MM-dd HH:mm:ss")
LENIENT_NULL_TOKENS = ("null", "\\N")

FIRST_READING, REPLAY = "first", "replay"

_LINE_KEY = ["file_id", "line_no"]


def parse_leniently(
    lines: DataFrame, passthrough_columns: Sequence[Column | str]
) -> DataFrame:
    """Parse trips from ``line``, also accepting the lenient timestamps and nulls, and integers like 7.0.

    These fields are normalized first, and the line then goes through the standard CSV parser.
    """
    field_types = typed_literal(
        [field.dataType.typeName() for field in TRIP_SCHEMA], "array<string>"
    )
    normalized_line = F.array_join(
        F.zip_with("fields", field_types, _normalize_field), ","
    )
    text = F.when(F.size("fields") == len(TRIP_SCHEMA), normalized_line).otherwise(
        F.col("line")
    )
    normalized_df = lines.withColumn("fields", split_csv_fields("line")).withColumn(
        "text", text
    )
    formats = replace(CSV_TRIP_FEED.formats, timestamp="yyyy-MM-dd HH:mm:ss")
    return parse_csv(
        normalized_df, TRIP_SCHEMA, formats, passthrough_columns, F.col("text")
    )


def _normalize_field(field: Column, kind: Column) -> Column:
    text = unquote_field(field)
    timestamp = parse_timestamp(text, *LENIENT_TIMESTAMP_FORMATS).cast("string")
    return (
        F.when(kind == "string", field)
        .when(text.isin(*LENIENT_NULL_TOKENS), "")
        .when(kind == "timestamp", F.coalesce(timestamp, field))
        .when(
            kind == "integer", F.regexp_replace(field, r'(?<=\d)\.0(?="?[ \t]*\z)', "")
        )
        .otherwise(field)
    )


def ingest_for_replay(
    lines: DataFrame, lake: Lake, name: str = "tripdata"
) -> PartitionedSplit:
    """Publish trips with their file ID and line number, partitioned by parsing pass (``reading``)."""
    records = parse_csv_trips(
        lines, [*_LINE_KEY, "load_period", F.lit(FIRST_READING).alias("reading")]
    )
    datasets = lake.partitioned_split(name, records.schema, "reading")
    datasets.canonical.clear(REPLAY)
    datasets.write_partition(records, FIRST_READING)
    return datasets


def replay_quarantine(datasets: PartitionedSplit) -> None:
    """Move records that pass lenient parsing from the error dataset to the canonical dataset.

    Records are appended before they are removed, skipping any that an earlier replay appended. An
    interrupted replay therefore loses no data and is safe to rerun.
    """
    quarantined_df = datasets.error.read()
    # The quarantine has few partitions, and lenient parsing costs far more than the shuffle.
    lines = repartition_across_cores(
        quarantined_df.select(
            *_LINE_KEY, "load_period", F.col(CORRUPT_RECORD_COLUMN).alias("line")
        ),
        *_LINE_KEY,
    )
    records = parse_leniently(
        lines, [*_LINE_KEY, "load_period", F.lit(REPLAY).alias("reading")]
    )
    recovered_df = materialize(good_records(records))
    datasets.canonical.append(
        recovered_df.join(datasets.canonical.read([REPLAY]), _LINE_KEY, "left_anti")
    )
    datasets.error.replace(
        quarantined_df.join(recovered_df, _LINE_KEY, "left_anti"), [FIRST_READING]
    )


def trip_error_replay(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Ingest the trip files, then reprocess the quarantined records with lenient parsing.

    Returns each originally invalid record, labeled ``recovered`` (with its values) or ``still_bad``.
    """
    datasets = ingest_for_replay(
        read_table(spark, source, "trip_lines"), open_lake(spark, root)
    )
    replay_quarantine(datasets)
    recovered_df = datasets.canonical.read([REPLAY]).select(
        *_LINE_KEY, F.lit("recovered").alias("outcome"), *TRIP_COLUMNS
    )
    return union_all(
        [
            recovered_df,
            datasets.error.read().select(
                *_LINE_KEY, F.lit("still_bad").alias("outcome")
            ),
        ]
    )
