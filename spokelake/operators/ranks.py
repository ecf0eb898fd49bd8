"""Exact order statistics for groups of any size.

Values are first counted in buckets (bands). The counts identify the band containing the target
rank, and only that band is sorted, so no task has to sort or hold an entire group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAND_BITS = 16


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return ``dividend / divisor`` rounded up, using only integer arithmetic."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def select_row_at_rank(
    counts: DataFrame,
    keys: Sequence[str],
    order_by: str,
    rank_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the row containing a target rank per key, where each row represents ``count`` values.

    ``rank_fn`` maps the key's total count to the 1-based target rank. The output column ``place`` is
    that rank relative to the start of the selected row. Keys with too few values are omitted.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_count = F.sum("count").over(window) - F.col("count")
    ranked = counts.withColumn(
        "place", rank_fn(F.sum("count").over(unbounded_window)) - preceding_count
    )
    return ranked.filter(F.col("place").between(1, F.col("count"))).drop("count")


def lower_median(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's ``median``: the integer at ascending rank ceil(n/2) among its n values.

    ``counts`` has one row per key and value, with its ``count``. Neither may be null.
    """
    banded = counts.select(
        *keys, value_col, "count", F.shiftright(value_col, BAND_BITS).alias("band")
    )
    band_counts = banded.groupBy(*keys, "band").agg(F.sum("count").alias("count"))
    median_band = select_row_at_rank(
        band_counts, keys, "band", lambda total: ceil_div(total, 2)
    )
    candidates = banded.join(median_band, [*keys, "band"])
    median_rows = select_row_at_rank(
        candidates, [*keys, "band"], value_col, lambda _: F.col("place")
    )
    return median_rows.select(*keys, F.col(value_col).alias("median"))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every input partition before the shuffle, so a hot key stays small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's maximum row by ``order_by`` (nulls lowest), plus any extra aggregates."""
    max_row = F.max(F.struct(*order_by)).alias("_greatest")
    grouped = df.groupBy(*keys).agg(max_row, *aggregates)
    return grouped.select(*keys, "_greatest.*", *grouped.columns[len(keys) + 1 :])
