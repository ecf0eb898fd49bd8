"""Parquet tables that are updated at partition level."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake import storage
from spokelake.operators.frames import collect_distinct_values, empty_dataframe

# The characters Spark escapes in partition directory names, and its placeholder for null.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A directory of Parquet files, partitioned by one column of ``schema``.

    The column must have low cardinality, such as months, days or hash buckets. New partitions are
    staged next to the existing ones and swapped in once all tasks have succeeded, so a write may
    read the partitions it replaces. Concurrent writers are not supported.

    Partitions are identified by their value as a string, or None. Strings round-trip through
    Python unchanged, whereas very old dates do not.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition: str

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A table not yet written reads as empty.

        Other partitions are pruned without listing their files.
        """
        requested_paths = (
            {self.path} if partitions is None else set(map(self.folder, partitions))
        )
        if not (
            existing_paths := sorted(
                path for path in requested_paths if storage.exists(self.spark, path)
            )
        ):
            return empty_dataframe(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )
        return df if partitions is None else df.filter(self.among(partitions))

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``df``."""
        return collect_distinct_values(df.select(self._name().alias("name")), "name")

    def partition_of_folder(self, dir_name: Column) -> Column:
        """Decode the partition value from a column of partition directory names."""
        escaped = F.substring(dir_name, len(self.partition) + 2, F.length(dir_name))
        value = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
        return F.nullif(value, F.lit(_NULL_PARTITION))

    def value_of(self, dir_name: str) -> str | None:
        """Decode a single directory name, like :meth:`partition_of_folder`."""
        value = unquote(dir_name.partition("=")[2])
        return None if value == _NULL_PARTITION else value

    def file_schema(self) -> StructType:
        """Return the schema of the data files, which excludes the partition column."""
        return empty_dataframe(self.spark, self.schema).drop(self.partition).schema

    def among(self, partitions: Collection[Any], column: str | None = None) -> Column:
        """Build a null-safe IN predicate on ``column``, which defaults to the partition column."""
        value_col = self._name(column)
        values = partition_names(partitions)
        is_match = value_col.isin(sorted(values - {None}))
        return is_match | value_col.isNull() if None in values else is_match

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "overwrite", "static")

    def append(self, df: DataFrame) -> list[str | None]:
        """Append rows and return the partitions written to."""
        return self._write(df, "append", "static")

    def replace(self, df: DataFrame, partitions: Collection[Any] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions' files untouched.

        Any of ``partitions`` that receive no rows are truncated. Spark's dynamic partition
        overwrite alone would leave their stale rows in place.
        """
        written_partitions = self._write(df, "overwrite", "dynamic")
        for name in partition_names(partitions).difference(written_partitions):
            self.clear(name)

    def write_partition(self, df: DataFrame, partition: Any) -> None:
        """Overwrite a single partition with ``df``, which does not need the partition column.

        This avoids the sort that :meth:`replace` needs, but deletes the old rows before writing.
        Use it for partitions that nothing relies on until they are complete, such as per-batch ones.
        """
        df.drop(self.partition).write.parquet(self.folder(partition), mode="overwrite")

    def clear(self, partition: Any) -> None:
        self.write_partition(empty_dataframe(self.spark, self.schema), partition)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact: bool = True,
    ) -> None:
        """Rewrite only the partitions affected by ``updates``.

        ``merge_fn`` takes their existing rows and returns their new contents. If its result is
        already distributed by the partition column, ``compact=False`` avoids a shuffle.
        """
        affected_partitions = self.partitions_of(updates)
        if affected_partitions:
            merged_df = merge_fn(self.read(affected_partitions))
            self.replace(
                self.compacted(merged_df) if compact else merged_df, affected_partitions
            )

    def compacted(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to write few files per partition. Large partitions still span tasks."""
        return df.hint("rebalance", self.partition)

    def _name(self, column: str | None = None) -> Column:
        return F.col(column or self.partition).cast("string")

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str) -> list[str | None]:
        observation = Observation()
        value_col = self._name()
        metric_exprs = F.collect_set(value_col).alias("names"), F.bool_or(
            value_col.isNull()
        ).alias("has_null")
        writer = df.observe(observation, *metric_exprs).write.partitionBy(
            self.partition
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(self.path, mode)
        metrics = observation.get
        return [*metrics["names"], None] if metrics["has_null"] else metrics["names"]

    def folder(self, partition: Any) -> str:
        (name,) = partition_names([partition])
        escaped = _ESCAPED_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", name or _NULL_PARTITION
        )
        return f"{self.path}/{self.partition}={escaped}"


def partition_names(partitions: Collection[Any]) -> set[str | None]:
    return {None if value is None else str(value) for value in partitions}
