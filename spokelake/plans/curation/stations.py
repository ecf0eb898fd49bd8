"""Station dimensions built from the feed: current state and attribute history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import (
    POLL_KEY,
    STATION_FEED,
    STATION_POSITION_COLUMNS,
    open_lake,
    polled_stations,
)
from spokelake.functions.columns import all_not_null
from spokelake.functions.geo import is_valid_position
from spokelake.operators.ranks import max_row_per_key
from spokelake.operators.sequences import find_consecutive_runs
from spokelake.operators.split import split
from spokelake.sinks.lake import CANONICAL, Lake, to_path_segment
from spokelake.sources.tables import RawTables, filter_by_period, read_table
from spokelake.tables.keyed_state import upsert_aggregates
from spokelake.tables.table import Table
from spokelake.workspace import cached, map_concurrently, materialize, run_concurrently

# A station's current state is the row that ranks highest when ordered by these columns.
_RECENCY_ORDER = (
    "polled_at",
    "free_bikes",
    "empty_slots",
    "name",
    "latitude",
    "longitude",
)
_CURRENT_COLUMNS = """id string, polled_at timestamp_ntz, name string, latitude double,
    longitude double, free_bikes int, empty_slots int, first_polled timestamp_ntz"""
_ATTRIBUTES = ("name", *STATION_POSITION_COLUMNS)


def current_station_table(lake: Lake, name: str = "stations_current") -> Table:
    return lake.table(name, _CURRENT_COLUMNS)


def get_latest_states(polls: DataFrame) -> DataFrame:
    """Return the latest poll for each ``id``, materialized and ready to upsert."""
    valid_polls = polls.filter(all_not_null("id", "polled_at"))
    return materialize(
        _latest(valid_polls.withColumn("first_polled", F.col("polled_at")))
    )


def upsert_current_states(table: Table, states: DataFrame) -> None:
    """Upsert the output of :func:`get_latest_states` into the current-state table by ``id``.

    Existing and incoming rows are ranked by the same ordering, so a late-arriving poll never
    overwrites a newer one. Loads are idempotent and can be applied in any order.
    """
    upsert_aggregates(table, states, ["id"], _latest)


def _latest(states: DataFrame) -> DataFrame:
    first_polled = F.min("first_polled").alias("first_polled")
    return max_row_per_key(states, ["id"], _RECENCY_ORDER, first_polled)


def build_attribute_history(status: DataFrame) -> DataFrame:
    """Build one version per station and run of consecutive polls with the same name and position."""
    valid_polls = status.filter(
        all_not_null(*POLL_KEY, "name") & is_valid_position(STATION_POSITION_COLUMNS)
    )
    versions = find_consecutive_runs(
        max_row_per_key(valid_polls, POLL_KEY, _ATTRIBUTES),
        ["stationid"],
        "polled_at",
        _ATTRIBUTES,
    )
    return versions.select(
        "stationid",
        F.col("run_no").cast("int").alias("version_no"),
        *_ATTRIBUTES,
        F.col("started_at").alias("valid_from"),
        F.col("ended_at").alias("valid_to"),
        F.col("row_count").alias("poll_count"),
    )


def station_current_upsert(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Upsert each station's latest state from the published readings, then each month's polls."""
    raw_tables = RawTables(spark, source)
    lake = open_lake(spark, root)
    polls = polled_stations(
        raw_tables.deliveries(STATION_FEED), ["load_period", "doc_id"]
    )

    def read_month(period: str) -> DataFrame:
        with cached(filter_by_period(polls, period)) as records:
            valid_df, invalid_df = split(records)
            lake.quarantine(
                invalid_df, f"{STATION_FEED.dataset}{to_path_segment(period)}"
            )
            return get_latest_states(
                valid_df.withColumnRenamed("timestamp", "polled_at")
            )

    # Read the loads concurrently, but upsert sequentially to avoid conflicts on shared keys.
    published_states, monthly_states = run_concurrently(
        spark,
        lambda: get_latest_states(read_table(spark, source, "station_status")),
        lambda: map_concurrently(spark, read_month, raw_tables.periods(STATION_FEED)),
    )
    table = current_station_table(lake)
    for states in [published_states, *monthly_states]:
        upsert_current_states(table, states)
    return table.read()


def station_attribute_history(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish a station dimension with a new version whenever a name or position changes."""
    versions = build_attribute_history(read_table(spark, source, "station_status"))
    return open_lake(spark, root).write(versions, CANONICAL, "station_versions")
