"""Streaming jobs for the trip feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from spokelake.bikeshare import (
    APP_TRIP_FEED,
    TRIP_FEEDS_BY_CHANNEL,
    TRIP_COLUMNS,
    CSV_TRIP_FEED,
    TRIP_SCHEMA,
    app_trips,
    parse_csv_trips,
    open_lake,
)
from spokelake.functions.columns import all_not_null
from spokelake.operators.frames import empty_dataframe, union_all
from spokelake.operators.split import good_records, is_bad, split
from spokelake.sinks.lake import CANONICAL, ERROR, Lake, error_dataset_name
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN
from spokelake.sources.tables import RawTables, read_table
from spokelake.streaming.runner import ReplaySource, replay, build_batch_writer
from spokelake.streaming.totals import merge_batch_aggregates
from spokelake.workspace import cached, run_concurrently

ALERT_MIN_RECORDS = 20
ALERT_BAD_PERCENT = 5
STATE_PARTITIONS = 2


class TripIngest:
    """Parses CSV lines and appends the records to a canonical dataset and an error dataset.

    Both are partitioned by batch ID, so a reprocessed batch overwrites its own output.
    """

    def __init__(
        self, lake: Lake, schema: StructType, name: str = "tripdata_stream"
    ) -> None:
        self.lake = lake
        self.schema = schema
        self.name = name
        stored_schema = CSV_TRIP_FEED.stored_type(
            lake.spark, schema, "batch_id bigint, load_period string"
        )
        self.datasets = lake.partitioned_split(name, stored_schema, "batch_id")

    def __call__(self, lines: DataFrame) -> DataStreamWriter:
        records = CSV_TRIP_FEED.records(lines, self.schema, ["load_period"])
        return build_batch_writer(records, self.write, self.lake, self.name)

    def write(self, records: DataFrame, batch_id: int) -> None:
        self.datasets.write_partition(records, batch_id)


class TripDeduplicator:
    """Deduplicates the valid trip records parsed from the app's JSON lines.

    The output dataset doubles as the deduplication state. Duplicates share a start date, so a batch
    is compared only with the date partitions it has trips in, however late those trips arrive.
    """

    def __init__(self, lake: Lake, name: str = "apptrips_once") -> None:
        self.lake, self.name = lake, name
        error_schema = APP_TRIP_FEED.stored_type(
            lake.spark, TRIP_SCHEMA, "batch_id bigint"
        )
        output_schema = self._dated(empty_dataframe(lake.spark, error_schema)).schema
        self.output = lake.partitioned(CANONICAL, name, output_schema, "start_date")
        self.errors = lake.partitioned(
            ERROR, error_dataset_name(name), error_schema, "batch_id"
        )

    def __call__(self, lines: DataFrame) -> DataStreamWriter:
        return build_batch_writer(app_trips(lines), self.write, self.lake, self.name)

    def write(self, records: DataFrame, batch_id: int) -> None:
        with cached(records):
            good, bad = split(records)
            trips = self._dated(good)
            existing = self.output.read(self.output.partitions_of(trips))
            run_concurrently(
                self.lake.spark,
                lambda: self.output.append(
                    self.output.compacted(trips.distinct().subtract(existing))
                ),
                lambda: self.errors.write_partition(bad.hint("rebalance"), batch_id),
            )

    @staticmethod
    def _dated(records: DataFrame) -> DataFrame:
        return records.select(*TRIP_COLUMNS, F.to_date("starttime").alias("start_date"))


class ErrorRateMonitor:
    """Computes the error rate per channel and delivery date, and flags days above the threshold.

    The state is only two rows per day, so this job uses Spark's state store. Spark keeps one store
    per shuffle partition, so create the input streams in a session with few shuffle partitions.
    """

    def __init__(self, lake: Lake, name: str = "error_rates") -> None:
        self.lake, self.name = lake, name
        schema = """channel string, delivery_date date, record_count bigint, bad_count bigint,
            bad_share double, alert boolean"""
        self.rates = lake.partitioned(CANONICAL, name, schema, "channel")

    def __call__(self, csv_lines: DataFrame, json_lines: DataFrame) -> DataStreamWriter:
        delivery_date = F.to_date("delivered_at").alias("delivery_date")
        records = union_all(
            [
                parse_csv_trips(
                    csv_lines, [F.lit("csv").alias("channel"), delivery_date]
                ),
                app_trips(json_lines, [F.lit("json").alias("channel"), delivery_date]),
            ]
        )
        total = F.count("*")
        bad_count = F.count_if(is_bad())
        rates = records.groupBy("channel", "delivery_date").agg(
            total.alias("record_count"),
            bad_count.alias("bad_count"),
            (bad_count / total).alias("bad_share"),
            (
                (total >= ALERT_MIN_RECORDS)
                & (100 * bad_count > ALERT_BAD_PERCENT * total)
            ).alias("alert"),
        )
        return build_batch_writer(rates, self.write, self.lake, self.name).outputMode(
            "complete"
        )

    def write(self, rates: DataFrame, batch_id: int) -> None:
        self.rates.replace(rates.repartition("channel"))


class DepartureCounter:
    """Counts departures per station in one-hour windows that slide every 30 minutes."""

    KEY = ("day", "startstationid", "window_start")

    def __init__(self, lake: Lake, name: str = "station_departures") -> None:
        self.lake, self.name = lake, name
        schema = """startstationid int, window_start timestamp_ntz, departures bigint,
            customer_departures bigint, batch_id bigint, day date"""
        self.counts = lake.partitioned(CANONICAL, name, schema, "day")

    def __call__(self, lines: DataFrame) -> DataStreamWriter:
        trips = good_records(app_trips(lines)).filter(
            all_not_null("startstationid", "starttime")
        )
        windowed = trips.select(
            "startstationid",
            F.window("starttime", "1 hour", "30 minutes")["start"].alias(
                "window_start"
            ),
            F.lit(1).cast("long").alias("departures"),
            F.col("usertype")
            .eqNullSafe("Customer")
            .cast("long")
            .alias("customer_departures"),
        )
        return build_batch_writer(
            windowed.withColumn("day", F.to_date("window_start")),
            self.write,
            self.lake,
            self.name,
        )

    def write(self, departures: DataFrame, batch_id: int) -> None:
        with cached(departures):
            merge_batch_aggregates(
                self.counts, departures, batch_id, self.KEY, self._add_up
            )

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.KEY).agg(
            *[F.sum(name).alias(name) for name in ("departures", "customer_departures")]
        )


def _read_replay_source(spark: SparkSession, source: str, table: str) -> ReplaySource:
    return ReplaySource(read_table(spark, source, table), "delivered_at")


def stream_trip_ingest(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Ingest trip files in arrival order across several restarts and return all stored records."""
    schema = RawTables(spark, source).schema(CSV_TRIP_FEED.schema_name)
    job = TripIngest(open_lake(spark, root), schema)
    replay(job, _read_replay_source(spark, source, "trip_lines"))
    return job.datasets.read_with_zone().select(
        "load_period", "zone", *TRIP_COLUMNS, CORRUPT_RECORD_COLUMN
    )


def stream_trip_dedup(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the app's trip stream, no matter how often or how late a trip is delivered."""
    job = TripDeduplicator(open_lake(spark, root))
    replay(job, _read_replay_source(spark, source, "trip_json_lines"))
    return job.output.read().drop("start_date")


def stream_error_rate_alerts(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Monitor both trip channels and flag the days whose error rate exceeds the threshold."""
    job = ErrorRateMonitor(open_lake(spark, root))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    replay(
        job,
        *[
            _read_replay_source(session, source, feed.source)
            for feed in TRIP_FEEDS_BY_CHANNEL.values()
        ],
    )
    rates = job.rates.read()
    return rates.select("channel", *rates.drop("channel").columns)


def stream_station_departures(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Count departures per station in sliding one-hour windows, directly from the app's stream."""
    job = DepartureCounter(open_lake(spark, root))
    replay(job, _read_replay_source(spark, source, "trip_json_lines"))
    return job.counts.read().drop("batch_id", "day")
