"""Incremental file ingestion, using a ledger of processed files to make reruns idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import CSV_TRIP_FEED, TRIP_SCHEMA, parse_csv_trips, open_lake
from spokelake.functions.times import timestamp_ntz_literal
from spokelake.operators.frames import count_rows_by_key
from spokelake.operators.lookup import LookupTable
from spokelake.sinks.lake import STATE, Lake
from spokelake.sources.tables import read_table
from spokelake.workspace import materialize

MONTH_ENDS = ("2023-08-01", "2023-09-01")

_LINEAGE_COLUMNS = "file_id bigint, line_no bigint, load_period string"


@dataclass(frozen=True)
class PendingLoad:
    """Files whose records have been written but that are not yet committed to the ledger."""

    load_no: int
    files: DataFrame


class IncrementalLoader:
    """Loads trip files into a lake, ingesting each file exactly once.

    Each load writes its own partition of the canonical and error datasets, then the matching ledger
    partition. The load number is the ledger's highest plus one, so the next run after an
    interruption reuses the uncommitted load's number and overwrites its output.
    """

    def __init__(self, lines: DataFrame, lake: Lake, name: str = "tripdata") -> None:
        self.lines = lines
        time_bounds = F.min("delivered_at").alias("begun_at"), F.max(
            "delivered_at"
        ).alias("arrived_at")
        self.files = materialize(lines.groupBy("file_id").agg(*time_bounds))
        schema = CSV_TRIP_FEED.stored_type(
            lake.spark, TRIP_SCHEMA, f"{_LINEAGE_COLUMNS}, load_no int"
        )
        self.datasets = lake.partitioned_split(name, schema, "load_no")
        self.ledger = lake.partitioned(
            STATE,
            f"{name}_ledger",
            "file_id bigint, run_no int, load_no int",
            "load_no",
        )

    def run(self, run_no: int, arrived_before: str | None = None) -> None:
        """Load files missing from the ledger, optionally only those fully delivered before a cutoff."""
        pending = self.write_records(arrived_before)
        if pending is not None:
            audit_columns = {"run_no": F.lit(run_no), "load_no": F.lit(pending.load_no)}
            self.ledger.replace(pending.files.withColumns(audit_columns))

    def write_records(self, arrived_before: str | None = None) -> PendingLoad | None:
        """Write new files' records without updating the ledger. Return None if no files are new."""
        ledger_df = self.ledger.read()
        files_df = self.files
        if arrived_before is not None:
            files_df = files_df.filter(
                F.col("arrived_at") < timestamp_ntz_literal(arrived_before)
            )
        new_files = LookupTable.of(
            files_df.join(ledger_df, "file_id", "left_anti"),
            since=F.min("begun_at").cast("string"),
            until=F.max("arrived_at").cast("string"),
        )
        if new_files.metrics["since"] is None:
            return None
        load_no = (ledger_df.agg(F.max("load_no")).first()[0] or 0) + 1
        # The time range filter is pushed down, so the scan skips the text of other deliveries.
        since, until = (
            timestamp_ntz_literal(new_files.metrics[bound])
            for bound in ("since", "until")
        )
        in_range_df = self.lines.filter(F.col("delivered_at").between(since, until))
        new_lines = new_files.join(in_range_df, "file_id", "left_semi")
        records = parse_csv_trips(new_lines, ["file_id", "line_no", "load_period"])
        self.datasets.write_partition(records, load_no)
        return PendingLoad(load_no, new_files.rows.select("file_id"))

    def report(self) -> DataFrame:
        """Return the run number and the valid and invalid row counts of each file in the ledger."""
        ledger_df, (valid_df, invalid_df) = self.ledger.read(), self.datasets.read()
        counts_df = count_rows_by_key(
            ledger_df, ["file_id"], good_rows=valid_df, bad_rows=invalid_df
        )
        return ledger_df.select("file_id", "run_no").join(counts_df, "file_id")


def incremental_file_load(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    run_times: Sequence[str] = MONTH_ENDS,
    stopped_run: int | None = 2,
) -> DataFrame:
    """Load the trip files that arrived before each of ``run_times``, then all remaining files.

    To exercise recovery, ``stopped_run`` is interrupted before it updates the ledger, then rerun.
    Returns each file's run number and row counts.
    """
    loader = IncrementalLoader(
        read_table(spark, source, "trip_lines"), open_lake(spark, root)
    )
    for run_no, cutoff in enumerate([*run_times, None], start=1):
        if run_no == stopped_run:
            loader.write_records(cutoff)
        loader.run(run_no, cutoff)
    return loader.report()
