"""Materialized aggregates, maintained incrementally from the source table's change feed.

Counts and sums are invertible, so a removed row contributes a negative delta (Gupta, Mumick and
Subrahmanian, 1993). Deltas are pre-aggregated by group before any shuffle, and only groups whose
totals change are written. The source version is committed in the same transaction, so each change
is applied exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spokelake.functions.columns import column
from spokelake.operators.frames import empty_dataframe
from spokelake.operators.split import CANONICAL, record_zone
from spokelake.tables.keyed_state import run_maintenance_if_due
from spokelake.tables.log import AFTER, INSERTED, Version
from spokelake.tables.row_changes import read_change_feed, prepare_merge
from spokelake.tables.table import Table
from spokelake.tables.transaction import (
    ConflictError,
    Transaction,
    commit_retrying,
    prepare_overwrite,
)
from spokelake.workspace import scratch_scope

VERSIONS_PER_STEP = 16

_MARK = "source version"
_KEY = "_group"
_SIGN = "_sign"
# Serialize timestamps in group keys identically in every session, at microsecond precision.
_KEY_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class MaterializedAggregate:
    """A grouped aggregate of the valid rows in ``source``, stored at ``path``.

    ``keys`` and ``measures`` map names to deterministic SQL expressions over the source's latest
    schema. Null is a valid grouping key. Measures must be integral, because fractional sums would
    accumulate rounding errors as rows are retracted.
    """

    source: Table
    path: str
    keys: Mapping[str, str]
    measures: Mapping[str, str]

    @cached_property
    def table(self) -> Table:
        spark = self.source.spark
        empty_df = empty_dataframe(spark, self.source.snapshot().table.schema)
        for field in empty_df.selectExpr(*self.measures.values()).schema:
            if not isinstance(field.dataType, IntegralType):
                raise ValueError(f"the measure {field.name} is no whole number")
        schema = self._sum_up(empty_df.withColumn(_SIGN, F.lit(1))).schema
        return Table.create(spark, self.path, schema)

    def read(self) -> DataFrame:
        """Return each group's keys, ``n_rows``, and each measure's ``sum_`` and count (``n_``)."""
        sums = {
            f"sum_{name}": F.when(column(f"n_{name}") > 0, column(f"sum_{name}"))
            for name in self.measures
        }
        return self.table.read().withColumns(sums).drop(_KEY)

    def source_version(self) -> int:
        """Return the source version that the stored aggregate reflects."""
        return _get_source_version(self.table.log.latest())

    def refresh(self) -> None:
        """Apply pending source changes, or fully recompute if those changes have expired."""
        latest_version = self.source.log.latest().number
        while self.source_version() < latest_version:
            with scratch_scope(self.source.spark):
                commit_retrying(self._prepare_step)
            run_maintenance_if_due(self.table)

    def _prepare_step(self) -> Transaction:
        since = self.source_version()
        latest_snapshot = self.source.snapshot()
        until = latest_snapshot.version.number
        if since <= self.source.log.expired():
            totals_df = self._sum_up(latest_snapshot.read().withColumn(_SIGN, F.lit(1)))
            transaction = prepare_overwrite(self.table, totals_df)
        else:
            until = min(until, since + VERSIONS_PER_STEP)
            sign = (
                F.when(F.col("entry").isin(INSERTED, AFTER), 1)
                .otherwise(-1)
                .alias(_SIGN)
            )
            changes_df = read_change_feed(
                self.source, since, until, columns_of=latest_snapshot.version.number
            )
            deltas_df = self._sum_up(changes_df.select("row.*", sign))
            transaction = prepare_merge(self.table, deltas_df, [_KEY], self._combine)
        if _get_source_version(transaction.base.version) != since:
            transaction.abort()
            raise ConflictError(f"another refresh of {self.path} has come first")
        transaction.marks[_MARK], transaction.is_repeatable = until, False
        return transaction

    def _sum_up(self, signed_df: DataFrame) -> DataFrame:
        sign = F.col(_SIGN).cast("long")
        delta_exprs = [sign.alias("n_rows")]
        for name, measure in self.measures.items():
            value = F.expr(measure)
            delta_exprs.append(F.coalesce(sign * value, F.lit(0)).alias(f"sum_{name}"))
            delta_exprs.append(
                (sign * value.isNotNull().cast("long")).alias(f"n_{name}")
            )
        group_keys = [F.expr(key).alias(name) for name, key in self.keys.items()]
        return self._combine(
            signed_df.filter(record_zone(signed_df) == CANONICAL).select(
                *group_keys, *delta_exprs
            )
        )

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        """Sum partial aggregates by group, dropping groups whose totals are all zero."""
        group_keys = list(map(column, self.keys))
        value_columns = [
            name for name in partials_df.columns if name not in (*self.keys, _KEY)
        ]
        totals_df = partials_df.groupBy(*group_keys).agg(
            *(F.sum(column(name)).alias(name) for name in value_columns)
        )
        nonzero_df = totals_df.filter(
            reduce(or_, (column(name) != 0 for name in value_columns))
        )
        return nonzero_df.withColumn(
            _KEY, F.to_json(F.struct(*group_keys), _KEY_FORMAT_OPTIONS)
        )


def _get_source_version(version: Version) -> int:
    return version.marks.get(_MARK, 0)
