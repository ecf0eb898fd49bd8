"""As-of join: match each event to the latest observation at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokelake.functions.columns import all_not_null, column, sum_or_zero
from spokelake.functions.times import add_seconds, time_bucket
from spokelake.operators.frames import union_all
from spokelake.operators.lookup import (
    DEFAULT_ROWS_PER_SALT,
    ROWS_PER_SALT_CONF,
    LookupTable,
)

_TOLERANCES_PER_TIME_BUCKET = 4
_NUM_BINS = 2**12


def join_as_of(
    events: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    event_time: str,
    observed_time: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Left join each event to its key's latest observation at most ``tolerance_seconds`` earlier.

    Observations must be unique by key and time. Events are matched in one shuffle, by sorting them
    together with the observations in their time bucket. Observations near the end of a bucket are
    replicated into the next. Events with a null key, or in a bucket that no observation covers,
    skip the shuffle. No event is paired with more than one observation at any stage.
    """
    bucket_seconds = max(1, _TOLERANCES_PER_TIME_BUCKET * tolerance_seconds)
    expires_at = add_seconds(observed_time, tolerance_seconds)
    bucket_ranges = observations.withColumns(
        {
            "_from": time_bucket(observed_time, bucket_seconds),
            "_to": time_bucket(expires_at, bucket_seconds),
        }
    )
    exploded_bucket = F.explode(F.sequence("_from", "_to")).alias("_slice")
    value_columns = [name for name in observations.columns if name not in keys]
    aliases = {
        name: event_time if name == observed_time else f"_seen_{name}"
        for name in value_columns
    }
    bucketed_observations = bucket_ranges.select(
        *keys,
        exploded_bucket,
        *(column(name).alias(alias) for name, alias in aliases.items()),
    )
    observation = F.struct(
        *(column(alias).alias(name) for name, alias in aliases.items())
    )

    # One row per time bucket, regardless of the number of keys and observations.
    covered_buckets = LookupTable.of(
        bucket_ranges.select("_from", "_to")
        .distinct()
        .select(exploded_bucket)
        .distinct()
    )
    bucketed_events = events.withColumn(
        "_slice", F.when(all_not_null(*keys), time_bucket(event_time, bucket_seconds))
    )
    candidate_events = covered_buckets.join(
        bucketed_events, "_slice", "left_semi"
    ).withColumn("_asks", F.lit(True))
    combined = union_all(
        [bucketed_observations.withColumn("_asks", F.lit(False)), candidate_events]
    )

    with_latest = _attach_latest_observation(combined, keys, event_time, observation)
    latest = F.col("_latest")
    within_tolerance = F.col(event_time) <= add_seconds(
        latest[observed_time], tolerance_seconds
    )
    joined = with_latest.withColumn("_latest", F.when(within_tolerance, latest))

    # Restore the event column types: the union with the observations may have widened a key.
    names = dict.fromkeys([*keys, event_time, *events.columns])
    event_columns = [
        column(name).cast(events.schema[name].dataType).alias(name) for name in names
    ]
    return union_all(
        [joined, covered_buckets.join(bucketed_events, "_slice", "left_anti")]
    ).select(*event_columns, "_latest.*")


def _attach_latest_observation(
    df: DataFrame, keys: Sequence[str], time_col: str, observation: Column
) -> DataFrame:
    """Return each event row (``_asks``) with the ``_latest`` observation for its key and bucket.

    Each key and time bucket is sorted by a single task. For skewed groups, only the distinct event
    times are sorted with the observations, and the matches are joined back to the events.
    """
    is_event = F.col("_asks")
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(time_col, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def forward_fill(combined: DataFrame) -> DataFrame:
        # Repartition first to shuffle flat columns, which are smaller than the observation struct.
        latest = F.last(F.when(~is_event, observation), ignorenulls=True).over(
            running_window
        )
        return (
            combined.repartition(*keys, "_slice")
            .withColumn("_latest", latest)
            .filter(is_event)
        )

    binned = df.withColumn(
        "_bin", F.pmod(F.xxhash64(*keys, "_slice"), F.lit(_NUM_BINS))
    )
    skewed_bins = _find_skewed_bins(binned.filter(is_event))
    if skewed_bins is None:
        return forward_fill(df)

    skewed_rows = skewed_bins.join(binned, "_bin", "left_semi")
    event_times = (
        skewed_rows.filter(is_event)
        .select(*keys, "_slice", time_col, "_asks")
        .distinct()
    )
    latest_by_time = forward_fill(
        union_all([skewed_rows.filter(~is_event), event_times])
    ).select(*keys, time_col, "_latest")
    matches = LookupTable.of(latest_by_time.filter(all_not_null("_latest")))
    unskewed_events = forward_fill(skewed_bins.join(binned, "_bin", "left_anti"))
    return union_all(
        [unskewed_events, matches.join(skewed_rows.filter(is_event), [*keys, time_col])]
    )


def _find_skewed_bins(df: DataFrame) -> LookupTable | None:
    """Return the ``_bin`` values with too many rows for one task, or None if there are none."""
    counts = df.groupBy("_bin").count()
    bin_counts = LookupTable.of(
        counts, total=sum_or_zero("count"), largest=F.max("count")
    )
    min_threshold = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_CONF, str(DEFAULT_ROWS_PER_SALT))
    )
    skew_threshold = max(min_threshold, 2 * bin_counts.metrics["total"] // _NUM_BINS)
    if (bin_counts.metrics["largest"] or 0) <= skew_threshold:
        return None
    return bin_counts.derive(
        lambda bins: bins.filter(F.col("count") > skew_threshold).select("_bin")
    )
