"""Hilbert curve clustering, which preserves data locality in two columns at once.

A lexicographic sort only helps lookups on the leading column. Along a Hilbert curve, each of n
equal ranges spans about 1/sqrt(n) of either column. Unlike Z-order, the curve is continuous, so
this holds wherever the range boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokelake.functions.columns import column, typed_literal

CURVE_BITS = 12

# Indexed by curve orientation (one of four) and quadrant (2x + y): the quadrant's position in the
# traversal order, and the orientation within that quadrant.
_QUADRANT_ORDER = [[0, 1, 3, 2], [2, 1, 3, 0], [2, 3, 1, 0], [0, 3, 1, 2]]
_ORIENTATION_TRANSITIONS = [[3, 0, 1, 0], [1, 1, 0, 2], [2, 3, 2, 1], [0, 2, 3, 3]]
_LEVELS_PER_LOOKUP = 4


def build_quantile_rankers(
    df: DataFrame, columns: Sequence[str], bits: int
) -> list[Callable[[Column], Column]]:
    """Return a function per numeric or time column that maps a value to a rank below ``2 ** bits``.

    Each rank holds roughly the same number of rows, regardless of outliers. Nulls get rank 0.
    """

    def compute_rank(bounds: Column, value: Column) -> Column:
        def bisect_step(rank: Column, step: Column) -> Column:
            return F.when(
                value >= F.get(bounds, rank + step - 1), rank + step
            ).otherwise(rank)

        return F.aggregate(_powers_of_two(bits), F.lit(0), bisect_step)

    return [
        partial(compute_rank, _cast_to_column_type(df, name, bounds))
        for name, bounds in zip(columns, _compute_quantile_bounds(df, columns, bits))
    ]


def with_quantile_ranks(df: DataFrame, columns: Sequence[str], bits: int) -> DataFrame:
    """Replace each of ``columns`` with its quantile rank, as in :func:`build_quantile_rankers`.

    Each binary search step is a separate projection, because Spark generates code for projections
    but interprets lambdas.
    """
    quantiles = _compute_quantile_bounds(df, columns, bits)
    rank_columns = [f"_rank{axis}" for axis in range(len(columns))]
    ranked = df.withColumns(dict.fromkeys(rank_columns, F.lit(0)))
    for step in (2**bit for bit in reversed(range(bits))):
        updated_ranks = {}
        for rank_col, name, bounds in zip(rank_columns, columns, quantiles):
            midpoint = F.get(
                _cast_to_column_type(df, name, bounds[step - 1 :: 2 * step]), rank_col
            )
            updated_ranks[rank_col] = 2 * F.col(rank_col) + F.when(
                column(name) >= midpoint, 1
            ).otherwise(0)
        ranked = ranked.withColumns(updated_ranks)
    return ranked.withColumns(dict(zip(columns, map(F.col, rank_columns)))).drop(
        *rank_columns
    )


def _compute_quantile_bounds(
    df: DataFrame, columns: Sequence[str], bits: int
) -> list[list[str]]:
    """Return each column's quantile boundaries as strings. An all-null column has none."""
    probabilities = typed_literal(
        [step / 2**bits for step in range(1, 2**bits)], "array<double>"
    )
    sketches = (
        F.percentile_approx(column(name), probabilities, 2**bits) for name in columns
    )
    bounds_row = df.agg(*(sketch.cast("array<string>") for sketch in sketches)).first()
    return [bounds or [] for bounds in bounds_row]


def _cast_to_column_type(df: DataFrame, name: str, values: list[str]) -> Column:
    data_type = df.schema[name].dataType.simpleString()
    return typed_literal(values, "array<string>").cast(f"array<{data_type}>")


def hilbert_index(x: Column, y: Column, bits: int) -> Column:
    """Return the Hilbert curve index of cell ``(x, y)`` in a square grid of side ``2 ** bits``."""
    index = F.lit(0).cast("long")
    orientation = F.lit(0)
    for remaining_bits in range(bits, 0, -_LEVELS_PER_LOOKUP):
        levels = min(remaining_bits, _LEVELS_PER_LOOKUP)
        side = 2**levels
        x_bits, y_bits = (
            F.shiftright(axis, remaining_bits - levels).bitwiseAND(side - 1)
            for axis in (x, y)
        )
        table_index = ((orientation * side + x_bits) * side + y_bits).cast("int")
        entry = F.get(
            typed_literal(_build_hilbert_table(levels), "array<int>"), table_index
        )
        index = index * side**2 + F.shiftright(entry, 2)
        orientation = entry.bitwiseAND(3)
    return index


def _build_hilbert_table(levels: int) -> list[int]:
    """Build a table mapping (orientation, x, y) to a packed curve index and 2-bit orientation."""
    table = []
    for orientation, x, y in product(range(4), range(2**levels), range(2**levels)):
        index = 0
        for bit in reversed(range(levels)):
            quadrant = 2 * (x >> bit & 1) + (y >> bit & 1)
            index = 4 * index + _QUADRANT_ORDER[orientation][quadrant]
            orientation = _ORIENTATION_TRANSITIONS[orientation][quadrant]
        table.append(4 * index + orientation)
    return table


def cluster_by_hilbert_curve(
    df: DataFrame,
    x_col: str,
    y_col: str,
    num_partitions: int,
    group_col: str | None = None,
) -> DataFrame:
    """Range-partition and sort ``df`` by the Hilbert index of two columns' quantile ranks.

    Partitions are about equal in size, so a hot value spans as many as it fills. If ``group_col``
    is given, each of its values is clustered along a separate curve.
    """
    # The input partition id splits up exact duplicates and, unlike rand(), is stable on task retry.
    tiebreaker = F.xxhash64(F.spark_partition_id(), column(x_col), column(y_col))
    group = column(group_col) if group_col else F.lit(0)
    keyed = df.select(F.struct("*"), group, column(x_col), column(y_col), tiebreaker)
    keyed = keyed.toDF("row", "group", "x", "y", "tie")
    ranked = with_quantile_ranks(keyed, ["x", "y"], CURVE_BITS)
    indexed = ranked.withColumn(
        "index", hilbert_index(F.col("x"), F.col("y"), CURVE_BITS)
    )
    sort_keys = ("group", "index", "tie")
    return (
        indexed.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("row.*")
    )


def _powers_of_two(bits: int) -> Column:
    return typed_literal([2**bit for bit in reversed(range(bits))], "array<int>")
