"""Data skipping for batches of lookups: match lookups to candidate files without a cross join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokelake.operators.curves import build_quantile_rankers

GRID_BITS = 6

_ANY = -1


def find_overlapping_files(
    lookups_df: DataFrame,
    files_df: DataFrame,
    ranges: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Join each lookup to the files whose ranges contain it, keeping the columns of both sides.

    ``ranges`` maps each lookup column to a file's min and max value. A null lookup value is a
    wildcard. The range join runs as an equi-join on a grid of quantile bins: each lookup falls in
    one cell, and each file is exploded to every cell that its ranges overlap.
    """
    cell_columns = [f"_cell{axis}" for axis in range(len(ranges))]
    rankers = build_quantile_rankers(lookups_df, list(ranges), GRID_BITS)
    is_in_range = F.lit(True)
    for cell_column, rank, (name, (low, high)) in zip(
        cell_columns, rankers, ranges.items()
    ):
        value = F.col(name)
        overlapping_cells = F.sequence(rank(low), rank(high))
        lookups_df = lookups_df.withColumn(
            cell_column, F.when(value.isNull(), _ANY).otherwise(rank(value))
        )
        files_df = files_df.withColumn(
            cell_column, F.explode(F.array_append(overlapping_cells, _ANY))
        )
        is_in_range &= value.isNull() | value.between(low, high)
    return (
        lookups_df.join(files_df, cell_columns).filter(is_in_range).drop(*cell_columns)
    )
