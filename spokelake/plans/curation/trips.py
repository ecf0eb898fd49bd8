"""Maintenance jobs for the published trip table: upsert, deduplicate, repartition and sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import TRIP_COLUMNS, TRIP_KEY, parse_csv_trips, open_lake
from spokelake.functions.columns import all_not_null, sum_or_zero
from spokelake.operators.frames import repartition_if_few_splits
from spokelake.operators.lookup import LookupTable
from spokelake.operators.ranks import max_row_per_key
from spokelake.operators.sampling import stratified_sample
from spokelake.operators.split import is_bad, split
from spokelake.sinks.lake import CANONICAL, Lake
from spokelake.sinks.partitioned import PartitionedTable
from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN
from spokelake.sources.tables import TABLE_COLUMNS, read_table
from spokelake.tables.row_changes import prepare_replace
from spokelake.tables.table import Table
from spokelake.tables.transaction import commit_retrying, prepare_overwrite
from spokelake.workspace import cached, materialize, run_concurrently

ROWS_PER_FILE = (100_000, 5_000_000)

# If a trip is delivered more than once, keep the record that ranks highest by these columns.
_PRECEDENCE_ORDER = ("revision", "delivered_at", "file_id", "line_no")


def _start_month() -> Column:
    return F.trunc(F.to_date("starttime"), "month").alias("start_month")


def trip_table(lake: Lake, name: str = "trips") -> Table:
    """Return the upsert target table, partitioned by start month (derived from the trip key)."""
    schema_ddl = f"change string, {TABLE_COLUMNS['trips']}, start_month date"
    return lake.table(name, schema_ddl, "start_month")


def store_trips(trips: DataFrame, table: Table) -> None:
    rows = trips.select(F.lit("kept").alias("change"), "*", _start_month())
    prepare_overwrite(table, rows).commit()


def resolve_latest_trips(
    lines: DataFrame, lake: Lake, name: str = "trips"
) -> DataFrame:
    """Return the latest record per bike and start time; quarantine bad and null-key records."""
    value_cols = [column for column in TRIP_COLUMNS if column not in TRIP_KEY]
    records = parse_csv_trips(
        repartition_if_few_splits(lines), ["load_period", *_PRECEDENCE_ORDER, "line"]
    )
    corrupt_record = F.when(is_bad() | ~all_not_null(*TRIP_KEY), F.col("line"))
    with cached(
        records.withColumn(CORRUPT_RECORD_COLUMN, corrupt_record).drop("line")
    ) as flagged_df:
        valid_df, invalid_df = split(flagged_df)
        latest_df = max_row_per_key(
            valid_df, TRIP_KEY, [*_PRECEDENCE_ORDER, "load_period", *value_cols]
        )
        updates = materialize(
            latest_df.select("load_period", *TRIP_COLUMNS, _start_month())
        )
        lake.quarantine(invalid_df, name)
    return updates


def upsert_trips(table: Table, updates: DataFrame) -> None:
    """Upsert ``updates``, replacing all existing rows with a matching key without rewriting files.

    Only the affected month partitions are read, and replaced rows are masked by deletion vectors.
    """
    key_cols = list(TRIP_KEY)
    update_keys = LookupTable.of(
        updates.select(*key_cols), months=F.collect_set(_start_month().cast("string"))
    )

    def add_change_type(replaced_rows: DataFrame) -> DataFrame:
        matched_keys = (
            replaced_rows.select(*key_cols)
            .distinct()
            .withColumn("change", F.lit("updated"))
        )
        return updates.join(matched_keys, key_cols, "left").fillna(
            {"change": "inserted"}
        )

    commit_retrying(
        lambda: prepare_replace(
            table, update_keys, add_change_type, update_keys.metrics["months"]
        )
    )


def deduplicate(trips: DataFrame) -> DataFrame:
    """Keep the latest published row per bike and start time, with its number of ``copies``.

    Rows with a null key are only merged with exact duplicates. Duplicates are aggregated map-side
    first, so even a heavily duplicated trip shuffles only one row per task.
    """
    priority_cols = ["load_period", "stoptime"]
    order_cols = [
        *priority_cols,
        *[name for name in trips.columns if name not in (*priority_cols, *TRIP_KEY)],
    ]
    keyed_trips = trips.withColumn(
        "_whole_row", F.when(~all_not_null(*TRIP_KEY), F.struct(*order_cols))
    )
    deduplicated = max_row_per_key(
        keyed_trips, [*TRIP_KEY, "_whole_row"], order_cols, F.count("*").alias("copies")
    )
    return deduplicated.select(*trips.columns, "copies")


def rewrite_by_start_date(
    trips: DataFrame,
    lake: Lake,
    rows_per_file: tuple[int, int] = ROWS_PER_FILE,
    name: str = "trips_by_day",
) -> PartitionedTable:
    """Write all trips partitioned by ``start_date``, keeping the file count low.

    High-volume days are salted across one task per output file; other days go to a single task.
    Within the bounds of ``rows_per_file``, files are as large as possible without idling cores.
    """
    dated_trips = trips.withColumn("start_date", F.to_date("starttime"))
    day_key = F.struct("start_date").alias("day")
    daily_counts = LookupTable.of(
        dated_trips.groupBy(day_key).count(), total=sum_or_zero("count")
    )
    min_rows, max_rows = rows_per_file
    num_tasks = 2 * lake.spark.sparkContext.defaultParallelism
    num_files = F.floor(
        F.col("count")
        / min(max_rows, max(min_rows, daily_counts.metrics["total"] // num_tasks))
    )
    large_days = daily_counts.derive(
        lambda df: df.filter(num_files > 1).select("day", num_files.alias("files"))
    )
    # Hashing the input partition id spreads exact duplicates across files and, unlike a random
    # salt, is stable across task retries.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *TRIP_KEY), F.coalesce("files", F.lit(1))
    )
    salted_trips = large_days.join(dated_trips.select("*", day_key), "day").withColumn(
        "file_no", salt
    )
    table = lake.partitioned(CANONICAL, name, dated_trips.schema, "start_date")
    table.overwrite(
        salted_trips.repartition("start_date", "file_no").select(*dated_trips.columns)
    )
    return table


def trip_upsert(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Upsert newly delivered trips and corrections into the published trips; return the table."""
    lake = open_lake(spark, root)
    trips = read_table(spark, source, "trips")
    table = trip_table(lake)
    _, updates = run_concurrently(
        spark,
        lambda: store_trips(trips, table),
        lambda: resolve_latest_trips(read_table(spark, source, "trip_lines"), lake),
    )
    upsert_trips(table, updates)
    return table.read().select("change", *trips.columns)


def trip_dedup(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Publish the trips with duplicates and superseded versions removed."""
    return open_lake(spark, root).write(
        deduplicate(read_table(spark, source, "trips")), CANONICAL, "uniquetrips"
    )


def trip_repartition(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Repartition the trips by start date; return each day's totals and file count."""
    table = rewrite_by_start_date(
        read_table(spark, source, "trips"), open_lake(spark, root)
    )
    file_stats = (
        table.read()
        .groupBy(
            "start_date", "load_period", F.col("_metadata.file_path").alias("file")
        )
        .agg(F.count("*").alias("rows"), F.sum("tripduration").alias("seconds"))
    )
    return file_stats.groupBy("start_date").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero("seconds").alias("duration_sum"),
        F.count_distinct("load_period").alias("period_count"),
        F.count_distinct("file").alias("file_count"),
    )


def trip_stratified_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a deterministic 1 percent sample of trips that covers every month and user type."""
    return stratified_sample(
        read_table(spark, source, "trips"), ["load_period", "usertype"], one_in=100
    )
