"""Write a load's valid and invalid records, for any number of periods, in a single pass.

Each task writes its records to one folder per zone and partition, so the input is scanned and
parsed once, with no cache and no shuffle. The folders are renamed into place only after all tasks
have succeeded, so a failed load changes nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake import storage
from spokelake.functions.columns import column
from spokelake.operators.frames import empty_dataframe
from spokelake.operators.split import ERROR, record_zone

# Above this many tasks, error records are rebalanced to avoid leaving many small files.
MAX_ERROR_FILES = 64

_SAFE_KEY_PATTERN = "[A-Za-z0-9-]{1,64}"
_NULL_KEY = "_null"


def partition_key(value: Column) -> Column:
    """Encode a value as a path- and URI-safe folder name. Null and empty get different keys."""
    text = value.cast("string")
    digest = F.concat(F.lit("_"), F.sha2(text, 224))
    return F.coalesce(
        F.when(text.rlike(rf"\A{_SAFE_KEY_PATTERN}\z"), text), digest, F.lit(_NULL_KEY)
    )


def key_of(value: Any) -> str:
    """Return the :func:`partition_key` of a Python string, integer, date or None."""
    if value is None:
        return _NULL_KEY
    text = str(value)
    return (
        text
        if re.fullmatch(_SAFE_KEY_PATTERN, text)
        else f"_{hashlib.sha224(text.encode()).hexdigest()}"
    )


def write_by_zone_and_partition(
    df: DataFrame, path: str, part: str | None, keep_part: bool
) -> None:
    """Write ``df`` to ``in_zone=<zone>/by_<part>=<key>`` under ``path``, which must not exist."""
    key = partition_key(column(part) if part else F.lit(None))
    partition_columns = {"in_zone": record_zone(df), _partition_column_name(part): key}
    output_df = df.select(
        "*", *(value.alias(name) for name, value in partition_columns.items())
    )
    (output_df if keep_part or not part else output_df.drop(part)).write.partitionBy(
        *partition_columns
    ).parquet(path)


def _partition_column_name(part: str | None) -> str:
    return "by_" + re.sub(r"\W", "_", part or "nothing", flags=re.ASCII)


@dataclass(frozen=True)
class StagedRecords:
    """Records that have been written to a staging folder but not yet published."""

    spark: SparkSession
    folder: str
    attic: str
    schema: StructType
    part: str | None
    values: list[str | None]
    """The partition values that have records, as strings."""
    tasks: int

    def move(self, zone: str, value: Any, target: str) -> None:
        """Move one zone of one partition to ``target``, backing up any existing data there.

        A partition with no records in the zone produces an empty dataset that is still readable.
        """
        source = f"{self.folder}/in_zone={zone}/{_partition_column_name(self.part)}={key_of(value)}"
        if not storage.exists(self.spark, source):
            empty_dataframe(self.spark, self.schema).write.parquet(source)
        elif zone == ERROR and self.tasks > MAX_ERROR_FILES:
            errors_df = self.spark.read.schema(self.schema).parquet(source)
            source = f"{source}.all"
            errors_df.hint("rebalance").write.parquet(source)
        storage.move_to_backup(self.spark, target, self.attic)
        storage.move(self.spark, source, target)


@contextmanager
def staged(
    records: DataFrame, part: str | None, parent: str, attic: str
) -> Iterator[StagedRecords]:
    """Stage ``records``, without the ``part`` column, in a temporary folder under ``parent``."""
    spark = records.sparkSession
    observation = Observation()
    staging_dir = f"{parent}/{storage.generate_unique_name('load')}"
    # Wrap the value in an array so that collect_set keeps nulls.
    value = F.array((column(part) if part else F.lit(None)).cast("string"))
    metrics = F.collect_set(value).alias("values"), F.max(F.spark_partition_id()).alias(
        "last_task"
    )
    try:
        write_by_zone_and_partition(
            records.observe(observation, *metrics), staging_dir, part, keep_part=False
        )
        schema = StructType([field for field in records.schema if field.name != part])
        partition_values = [value for (value,) in observation.get["values"]]
        num_tasks = (observation.get["last_task"] or 0) + 1
        yield StagedRecords(
            spark, staging_dir, attic, schema, part, partition_values, num_tasks
        )
    finally:
        storage.delete_owned_path(spark, staging_dir)
