"""Join a large, possibly skewed DataFrame to a lookup table that has few rows per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spokelake.functions.columns import quoted, sum_or_zero
from spokelake.workspace import materialize_with_metrics

BROADCAST_BYTES_CONF = "spark.spokelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT_CONF = "spark.spokelake.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 200_000

_NUM_BUCKETS = 2**16
_ROW_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class LookupTable:
    """A materialized table that uses a broadcast join if small enough, or else a salted join."""

    rows: DataFrame
    size: int
    """Estimated in-memory size in bytes, computed while the table was written."""
    metrics: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, **metrics: Column) -> LookupTable:
        """Materialize ``df``, aggregating any ``metrics`` in the same pass."""
        size = sum_or_zero(_estimate_row_bytes(df.schema))
        materialized, metric_values = materialize_with_metrics(df, size=size, **metrics)
        return cls(materialized, metric_values["size"], metric_values)

    def derive(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Derive a lookup by renaming, filtering or grouping. The size must not increase."""
        return LookupTable(transform(self.rows), self.size)

    def join(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``facts`` to this table: ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        keys = [on] if isinstance(on, str) else list(on)
        if fits_broadcast(facts, self.size):
            return facts.join(F.broadcast(self.rows), keys, how)
        return _salted_join(facts, self.rows, keys, how)


def fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    """Return whether in-memory ``size_bytes`` is within the broadcast limit of ``df``'s session."""
    return size_bytes <= _get_int_conf(
        df, BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES
    )


def _get_int_conf(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def _estimate_row_bytes(schema: StructType) -> Column:
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(schema)}L"]
    for struct_field in schema:
        if isinstance(struct_field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(struct_field.name)}), 0)")
        elif isinstance(struct_field.dataType, (StructType, ArrayType, MapType)):
            size_exprs.append(
                f"4 * coalesce(octet_length(to_json({quoted(struct_field.name)})), 0)"
            )
    return F.expr(" + ".join(size_exprs))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys to distribute their fact rows across several tasks.

    Keys are hashed into a fixed number of buckets, so the row counts per bucket need only one
    partial aggregation and are small enough to broadcast. A skewed bucket gets salts in proportion
    to its row count, and its lookup rows are replicated for each salt. This at most doubles the
    size of the lookup table.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS)).alias("_bucket")
    # Align the join key types, because equal numbers of different types hash differently.
    lookup = lookup.withColumns(
        {key: F.col(key).try_cast(facts.schema[key].dataType) for key in keys}
    )
    bucket_counts, metrics = materialize_with_metrics(
        facts.groupBy(bucket).count(), total=sum_or_zero("count")
    )
    min_rows_per_salt = _get_int_conf(facts, ROWS_PER_SALT_CONF, DEFAULT_ROWS_PER_SALT)
    rows_per_salt = max(min_rows_per_salt, 2 * metrics["total"] // _NUM_BUCKETS)
    skewed_buckets = bucket_counts.filter(F.col("count") > rows_per_salt).select(
        "_bucket", F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.select("*", bucket).join(
            F.broadcast(skewed_buckets), "_bucket", "left"
        )
        return joined.fillna({"_salts": 1})

    # Salt by input partition id. It also splits up exact duplicates and, unlike a random number,
    # is stable when a failed task is retried.
    salted_facts = with_salt_count(facts).withColumn(
        "_salt", F.spark_partition_id() % F.col("_salts")
    )
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    temp_columns = ("_bucket", "_salts")
    return (
        salted_facts.drop(*temp_columns)
        .join(
            replicated_lookup.drop(*temp_columns).hint("merge"), [*keys, "_salt"], how
        )
        .drop("_salt")
    )
