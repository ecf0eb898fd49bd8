"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokelake.operators.frames import repartition_across_cores
from spokelake.operators.lookup import LookupTable
from spokelake.operators.ranks import BAND_BITS, ceil_div, select_row_at_rank
from spokelake.workspace import materialize

_COPIES_PER_CHUNK = 2**16


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int,
    seed: int = 0,
    margin: float = 6.0,
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) of each stratum's n rows, adding n as ``stratum_rows``.

    Each row gets a pseudorandom value from a hash of its content and the lowest values are selected,
    so the sample doesn't depend on row order. A prefilter drops high values early, keeping the
    sample size plus ``margin`` standard deviations, and is widened if too few rows pass it.
    """
    stratum = F.struct(*strata).alias("_stratum")
    stratum_sizes = LookupTable.of(
        df.groupBy(stratum).agg(F.count("*").alias("stratum_rows")), strata=F.count("*")
    )
    randomised = stratum_sizes.join(
        _with_random_values(df, seed).select("*", stratum), "_stratum", "inner"
    )
    sample_size = ceil_div(F.col("stratum_rows"), one_in)

    while True:
        prefilter_fraction = (
            sample_size + margin * F.sqrt(sample_size) + margin**2
        ) / F.col("stratum_rows")
        band = F.floor(F.col("_draw") / prefilter_fraction * 2**BAND_BITS)
        prefiltered = materialize(
            randomised.filter(F.col("_draw") < prefilter_fraction).withColumn(
                "_band", band
            )
        )
        band_counts = prefiltered.groupBy("_stratum", "stratum_rows", "_band").count()
        cutoff_bands = select_row_at_rank(
            band_counts, ["_stratum"], "_band", lambda _: sample_size
        )
        cutoffs = LookupTable.of(
            cutoff_bands.select(
                "_stratum",
                F.col("_band").alias("_cut"),
                F.col("place").alias("_wanted"),
            ),
            strata=F.count("*"),
        )
        if cutoffs.metrics["strata"] == stratum_sizes.metrics["strata"]:
            break
        margin = 2 * margin + 1

    candidates = cutoffs.join(prefiltered, "_stratum", "inner")
    row_number = F.row_number().over(
        Window.partitionBy("_stratum").orderBy("_draw", *df.columns)
    )
    below_cutoff = candidates.filter(F.col("_band") < F.col("_cut"))
    at_cutoff = candidates.filter(F.col("_band") == F.col("_cut")).withColumn(
        "_place", row_number
    )
    output_columns = [*df.columns, "stratum_rows"]
    return below_cutoff.select(*output_columns).union(
        at_cutoff.filter(F.col("_place") <= F.col("_wanted")).select(*output_columns)
    )


def _with_random_values(df: DataFrame, seed: int) -> DataFrame:
    """Add a uniform ``_draw`` in [0, 1). Duplicate rows are numbered to get independent values."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    exceeds_chunk_size = F.col("_copies") > _COPIES_PER_CHUNK
    chunk_starts = F.sequence(F.lit(1), F.col("_copies"), F.lit(_COPIES_PER_CHUNK))
    skewed_chunks = repartition_across_cores(
        row_counts.filter(exceeds_chunk_size).withColumn(
            "_from", F.explode(chunk_starts)
        ),
        "_from",
        "_copies",
    )
    chunks = (
        row_counts.filter(~exceeds_chunk_size)
        .withColumn("_from", F.lit(1).cast("long"))
        .union(skewed_chunks)
    )
    copy_numbers = F.sequence(
        "_from", F.least("_copies", F.col("_from") + (_COPIES_PER_CHUNK - 1))
    )
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns, "_copy"), 11)
    return chunks.withColumn("_copy", F.explode(copy_numbers)).select(
        *df.columns, (hash_bits / 2**53).alias("_draw")
    )
