"""Streaming jobs for station polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from spokelake.bikeshare import (
    POLL_KEY,
    STATION_FEED,
    is_valid_reading,
    open_lake,
    readings,
    station_state,
)
from spokelake.functions.columns import all_not_null
from spokelake.operators.ranks import max_row_per_key
from spokelake.sinks.lake import CANONICAL, STATE, Lake
from spokelake.sources.tables import RawTables, read_table
from spokelake.streaming.runner import ReplaySource, replay, build_batch_writer
from spokelake.tables.keyed_state import upsert_aggregates


class StationIngest:
    """Appends flattened station documents to a history table and upserts the latest states."""

    RECENCY = ("polled_at", "free_bikes", "empty_slots", "name")

    def __init__(
        self, lake: Lake, schema: StructType, name: str = "stationdata_stream"
    ) -> None:
        self.lake = lake
        self.schema = schema
        self.name = name
        history_schema = STATION_FEED.stored_type(
            lake.spark, schema, "batch_id bigint, doc_id bigint"
        )
        self.history = lake.partitioned_split(name, history_schema, "batch_id")
        live_schema = """id string, polled_at timestamp_ntz, free_bikes int, empty_slots int,
            name string, element_count bigint"""
        self.live = lake.table(f"{name}_live", live_schema)

    def __call__(self, documents: DataFrame) -> DataStreamWriter:
        records = STATION_FEED.records(documents, self.schema, ["doc_id"])
        return build_batch_writer(records, self.write, self.lake, self.name)

    def write(self, records: DataFrame, batch_id: int) -> None:
        self.history.write_partition(records, batch_id)
        stored = self.history.canonical.read([batch_id]).withColumnRenamed(
            "timestamp", "polled_at"
        )
        states = stored.filter(all_not_null("id", "polled_at")).select(
            "id", *self.RECENCY, F.lit(1).cast("long").alias("element_count")
        )
        upsert_aggregates(self.live, states, ["id"], self._latest, batch_id)

    def _latest(self, states: DataFrame) -> DataFrame:
        return max_row_per_key(
            states, ["id"], self.RECENCY, F.sum("element_count").alias("element_count")
        )


class StateChangeDetector:
    """Maintains a table of station state transitions between empty, full and normal.

    Late data can invalidate earlier events, so a day's events are always recomputed from its stored
    readings and the station's closing state on its previous day with readings. A batch recomputes
    the days it has readings for, plus the days whose opening state comes from one of those.

    A calendar table stores each station's ranges of consecutive days with readings, usually one
    row. It locates the adjacent days across gaps of any size, so a batch scans no other history.
    """

    def __init__(self, lake: Lake, name: str = "station_events") -> None:
        self.lake, self.name = lake, name
        reading_schema = (
            "stationid bigint, polled_at timestamp_ntz, free_bikes int, empty_slots int"
        )
        event_schema = "stationid bigint, changed_at timestamp_ntz, old_state string, new_state string"
        self.readings = lake.partitioned(
            STATE, f"{name}_readings", f"{reading_schema}, day date", "day"
        )
        self.closing = lake.partitioned(
            STATE, f"{name}_closing", "stationid bigint, state string, day date", "day"
        )
        calendar_schema = "stationid bigint, first_day date, last_day date"
        self.calendar = lake.table(f"{name}_calendar", calendar_schema)
        self.events = lake.partitioned(
            CANONICAL, name, f"{event_schema}, day date", "day"
        )

    def __call__(self, status: DataFrame) -> DataStreamWriter:
        return build_batch_writer(status, self.write, self.lake, self.name)

    def write(self, status: DataFrame, batch_id: int) -> None:
        # Readings are deduplicated on read, so reprocessing a batch is idempotent.
        valid_rows = status.filter(is_valid_reading()).select(
            *POLL_KEY, "free_bikes", "empty_slots"
        )
        affected_days = self.readings.append(
            valid_rows.withColumn("day", F.to_date("polled_at"))
        )
        if not affected_days:
            return
        self._close_days(affected_days)
        runs = self._extend_calendar(affected_days, batch_id)
        days = sorted(
            {
                *affected_days,
                *self._days_in(self._neighbours(affected_days, runs), "next_day"),
            }
        )
        events = self._derive_events(days, self._openings(days, runs))
        self.events.replace(self.events.compacted(events), days)

    def _close_days(self, days: list[str]) -> None:
        """Store each station's state as of its last reading on each of the given days."""
        last_counts = [
            F.max(F.struct("polled_at", count_col))[count_col].alias(count_col)
            for count_col in ("free_bikes", "empty_slots")
        ]
        closing = self.readings.read(days).groupBy("stationid", "day").agg(*last_counts)
        self.closing.replace(
            closing.select("stationid", station_state().alias("state"), "day")
        )

    def _extend_calendar(self, days: list[str], batch_id: int) -> DataFrame:
        """Upsert the days; return each range with the nearest days ``before`` and ``after`` it."""
        new_ranges = self.closing.read(days).selectExpr(
            "stationid", "day first_day", "day last_day"
        )
        upsert_aggregates(
            self.calendar, new_ranges, ["stationid"], _merge_day_ranges, batch_id
        )
        window = Window.partitionBy("stationid").orderBy("first_day")
        before = F.lag("last_day").over(window)
        after = F.lead("first_day").over(window)
        return self.calendar.read().withColumns({"before": before, "after": after})

    def _neighbours(self, days: list[str], runs: DataFrame) -> DataFrame:
        """Return the ``previous_day`` and ``next_day`` with readings for each station and day."""
        joined = self.closing.read(days).join(runs, "stationid")
        return joined.filter("day BETWEEN first_day AND last_day").selectExpr(
            "stationid",
            "day",
            "if(day > first_day, day - 1, before) AS previous_day",
            "if(day < last_day, day + 1, after) AS next_day",
        )

    def _days_in(self, neighbours: DataFrame, name: str) -> list[str]:
        return self.events.partitions_of(
            neighbours.select(F.col(name).alias("day")).dropna()
        )

    def _openings(self, days: list[str], runs: DataFrame) -> DataFrame:
        """Look up opening states: each station's closing state on its previous day with readings."""
        neighbours = self._neighbours(days, runs)
        previous_states = self.closing.read(
            self._days_in(neighbours, "previous_day")
        ).selectExpr("stationid", "day AS previous_day", "state AS opening_state")
        return neighbours.join(previous_states, ["stationid", "previous_day"], "left")

    def _derive_events(self, days: list[str], opening_states: DataFrame) -> DataFrame:
        states = readings(self.readings.read(days)).select(
            "stationid",
            F.col("polled_at").alias("changed_at"),
            station_state().alias("new_state"),
            F.to_date("polled_at").alias("day"),
        )
        day_window = Window.partitionBy("stationid", "day").orderBy("changed_at")
        return (
            states.join(opening_states, ["stationid", "day"])
            .withColumn(
                "old_state",
                F.coalesce(F.lag("new_state").over(day_window), "opening_state"),
            )
            .filter("new_state IS DISTINCT FROM old_state")
            .select("stationid", "changed_at", "old_state", "new_state", "day")
        )


def _merge_day_ranges(runs: DataFrame) -> DataFrame:
    """Merge each station's adjacent or overlapping day ranges (gaps and islands)."""
    window = Window.partitionBy("stationid").orderBy("first_day", "last_day")
    max_previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = runs.withColumn(
        "follows_gap", F.datediff("first_day", max_previous_end) > 1
    )
    numbered = flagged.withColumn("run", F.count_if("follows_gap").over(window))
    bounds = F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    return numbered.groupBy("stationid", "run").agg(*bounds).drop("run")


def stream_station_ingest(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Ingest station documents in arrival order and return each station's latest state."""
    raw = RawTables(spark, source)
    job = StationIngest(open_lake(spark, root), raw.schema(STATION_FEED.schema_name))
    replay(job, ReplaySource(raw.deliveries(STATION_FEED), "delivered_at"))
    return job.live.read()


def stream_station_state_changes(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Derive state change events from station polls, recomputing them when late polls arrive."""
    job = StateChangeDetector(open_lake(spark, root))
    status = read_table(spark, source, "station_status").select(
        *POLL_KEY, "free_bikes", "empty_slots"
    )
    replay(job, ReplaySource(status, "polled_at"))
    return job.events.read().drop("day")
