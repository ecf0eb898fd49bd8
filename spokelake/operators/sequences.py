"""Skew-resistant window operators over each key's rows in time order.

A window partitioned by key alone would put a hot key's entire history in one task, so these
operators run in two stages. The first partitions by key and time slice, and resolves every row
whose neighbours are in the same slice. The second processes only each slice's first and last rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokelake.functions.times import HOUR, time_bucket
from spokelake.workspace import materialize

SLICE_SECONDS = 6 * HOUR

_BLOCK_BITS = 16


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add ``previous_<name>`` (lag) and ``next_<name>`` (lead) columns within each key.

    ``order_by`` must start with a non-null timestamp column and be unique within a key.
    """
    time_col = order_by[0]

    def lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **{f"previous_{name}": F.lag(name).over(window) for name in previous},
            **{f"next_{name}": F.lead(name).over(window) for name in following},
        }

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    sliced = df.withColumn("_slice", time_bucket(time_col, slice_seconds)).withColumns(
        {
            **lag_lead_columns(slice_window),
            "_first": F.lag(time_col).over(slice_window).isNull(),
            "_last": F.lead(time_col).over(slice_window).isNull(),
        }
    )
    is_boundary = F.col("_first") | F.col("_last")
    cross_slice_columns = lag_lead_columns(Window.partitionBy(*keys).orderBy(*order_by))
    boundary_rows = sliced.filter(is_boundary)
    for name, value in cross_slice_columns.items():
        is_missing = F.col("_first" if name.startswith("previous_") else "_last")
        boundary_rows = boundary_rows.withColumn(
            name, F.when(is_missing, value).otherwise(F.col(name))
        )
    return (
        sliced.filter(~is_boundary)
        .unionByName(boundary_rows)
        .drop("_slice", "_first", "_last")
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``value_cols``.

    The result has the keys, the values, ``run_no`` (1-based), ``started_at``, ``ended_at`` (the next
    run's start, or null) and ``row_count``. ``time_col`` must be non-null and unique within a key.
    """
    partial_runs = materialize(
        _find_runs_within_slices(df, keys, time_col, value_cols, slice_seconds)
    )
    is_first = F.col("piece_no") == 1
    is_boundary = is_first | F.col("ended_at").isNull()

    # A slice's first partial run may continue the previous run. The run number of its last one
    # must account for the interior runs in between, each of which is a complete run.
    key_window = Window.partitionBy(*keys).orderBy("started_at")
    value = F.struct(*value_cols)
    is_continuation = is_first & value.eqNullSafe(F.lag(value).over(key_window))
    new_run_count = (
        F.when(is_continuation, 0).when(is_first, 1).otherwise(F.col("piece_no") - 1)
    )
    boundary_runs = (
        partial_runs.filter(is_boundary)
        .withColumns(
            {
                "new_runs": new_run_count,
                "ended_at": F.coalesce(
                    "ended_at", F.lead("started_at").over(key_window)
                ),
            }
        )
        .withColumn("run_no", F.sum("new_runs").over(key_window))
    )
    merged_runs = boundary_runs.groupBy(*keys, *value_cols, "run_no").agg(
        F.min("started_at").alias("started_at"),
        F.max_by("ended_at", "started_at").alias("ended_at"),
        F.sum("row_count").alias("row_count"),
    )
    first_runs = boundary_runs.filter(is_first).select(*keys, "slice", "run_no")
    interior_runs = (
        partial_runs.filter(~is_boundary)
        .join(first_runs, [*keys, "slice"])
        .withColumn("run_no", F.col("run_no") + F.col("piece_no") - 1)
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns))


def _find_runs_within_slices(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    slice_seconds: int,
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "slice").orderBy(time_col)
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = F.struct(*value_cols)
    numbered = df.withColumn("slice", time_bucket(time_col, slice_seconds)).withColumns(
        {
            "place": F.row_number().over(slice_window),
            "size": F.count("*").over(unbounded_window),
            "opens": ~value.eqNullSafe(F.lag(value).over(slice_window)),
        }
    )
    next_run_position = F.coalesce(
        F.lead("place").over(slice_window), F.col("size") + 1
    )
    return numbered.filter("opens").select(
        *keys,
        *value_cols,
        "slice",
        F.row_number().over(slice_window).alias("piece_no"),
        F.col(time_col).alias("started_at"),
        F.lead(time_col).over(slice_window).alias("ended_at"),
        (next_run_position - F.col("place")).alias("row_count"),
    )


def with_row_position(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Add a 1-based ``position`` within each key, ordered by an integer column that has gaps."""
    with_blocks = df.withColumn("_block", F.shiftright(sequence_col, _BLOCK_BITS))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_block")
    ) - F.col("count")
    offsets = (
        with_blocks.groupBy(*keys, "_block")
        .count()
        .select(*keys, "_block", preceding_count.alias("_offset"))
    )
    position_in_block = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(sequence_col)
    )
    return (
        with_blocks.join(offsets, [*keys, "_block"])
        .withColumn("position", F.col("_offset") + position_in_block)
        .drop("_block", "_offset")
    )
