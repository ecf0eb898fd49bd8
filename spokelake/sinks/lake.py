"""Product datasets at ``<root>/<product>/<zone>/<name>.parquet``, optionally in a catalog."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake import storage
from spokelake.functions.columns import quoted
from spokelake.operators.split import CANONICAL, ERROR, Split
from spokelake.sinks.fan_out import StagedRecords, staged
from spokelake.sinks.partitioned import PartitionedTable, partition_names
from spokelake.tables.table import Table
from spokelake.workspace import map_concurrently

RAW = "raw"
HELD = "held"
STATE = "state"
TABLES = "tables"


def error_dataset_name(name: str) -> str:
    """Return the name of the dataset that quarantines the invalid records of ``name``."""
    return f"{name}_err"


def to_path_segment(value: str) -> str:
    """URL-encode a value, such as a period or a schema name, for use as a path segment."""
    return quote(value, safe="")


@dataclass(frozen=True)
class Lake:
    """The output location of a product. The URI scheme of ``root`` selects the storage backend.

    If ``database`` is set, each dataset is also registered there as an external table and exposed
    as a temp view, both named after the last segment of the dataset name.

    Loads are written under ``<root>/_staging`` and renamed into place. Replaced data is backed up
    under ``<root>/_replaced``.
    """

    spark: SparkSession
    root: str
    product: str
    database: str | None = None

    def folder(self, zone: str, *segments: str) -> str:
        """Build a path in a zone. Path traversal is rejected because writes overwrite."""
        relative_path = "/".join([self.product, zone, *segments])
        if {"", ".", ".."} & set(relative_path.split("/")):
            raise ValueError(f"{relative_path!r} is no valid path in the lake")
        return f"{self.root.rstrip('/')}/{relative_path}"

    def path(self, zone: str, name: str) -> str:
        return f"{self.folder(zone, name)}.parquet"

    def relative(self, location: str) -> str:
        """Return ``location`` relative to the lake root."""
        return location[location.rindex(f"/{self.product}/") + 1 :]

    def table_name(self, name: str) -> str:
        """Return the qualified catalog table name of a dataset."""
        table = name.rsplit("/", 1)[-1]
        if not re.fullmatch(r"\w+", table, re.ASCII):
            raise ValueError(f"{table!r} is no valid table name")
        return f"{quoted(self.database)}.{table}"

    def write(self, df: DataFrame, zone: str, name: str) -> DataFrame:
        """Overwrite a dataset and read it back. An empty dataset is still readable."""
        if self.database is not None:
            return self.save_table(df.write, zone, name)
        df.write.parquet(self.path(zone, name), "overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(zone, name))

    def save_table(self, writer: DataFrameWriter, zone: str, name: str) -> DataFrame:
        """Overwrite a dataset and its external table, using the layout configured on ``writer``."""
        table = self.table_name(name)
        path = self._location(self.path(zone, name))
        self._create_database()
        writer.saveAsTable(table, "parquet", "overwrite", path=path)
        return self._expose(name)

    def register(self, dataset: PartitionedTable, name: str) -> DataFrame:
        """Register a dataset and its current partitions in the catalog, and return the table."""
        table = self.table_name(name)
        schema_ddl = dataset.read().schema.toDDL()
        self._create_database()
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet
            PARTITIONED BY ({quoted(dataset.partition)}) LOCATION :path""",
            args={"path": self._location(dataset.path)},
        )
        self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)
        return self._expose(name)

    def quarantine(self, invalid_df: DataFrame, name: str) -> DataFrame:
        """Overwrite the error dataset of ``name``, rebalancing first to avoid small files."""
        return self.write(invalid_df.hint("rebalance"), ERROR, error_dataset_name(name))

    def publish(self, records: DataFrame, name: str) -> Split:
        """Write the valid and invalid records in a single pass, and read both back."""
        with self.staged(records) as staging:
            return self.adopt(staging, name)

    def staged(
        self, df: DataFrame, partition_col: str | None = None
    ) -> AbstractContextManager[StagedRecords]:
        """Stage ``df`` in a single pass, partitioned by zone and by ``partition_col``."""
        root = self.root.rstrip("/")
        return staged(df, partition_col, f"{root}/_staging", f"{root}/_replaced")

    def adopt(
        self, staging: StagedRecords, name: str, staged_partition: Any = None
    ) -> Split:
        """Promote a staged partition to ``name`` and its error dataset, and read both back."""
        datasets = ((CANONICAL, name), (ERROR, error_dataset_name(name)))
        return Split(
            *(self._adopt(staging, staged_partition, *dataset) for dataset in datasets)
        )

    def table(
        self,
        name: str,
        schema: StructType | str,
        partition_col: str | None = None,
        ranged: Sequence[str] = (),
    ) -> Table:
        """Return a table in this lake that supports concurrent writers and row-level changes."""
        return Table.create(
            self.spark, self.folder(TABLES, name), schema, partition_col, ranged
        )

    def partitioned(
        self, zone: str, name: str, schema: StructType | str, partition_col: str
    ) -> PartitionedTable:
        """Return a dataset in this lake that is updated at partition level."""
        return PartitionedTable(
            self.spark, self.path(zone, name), schema, partition_col
        )

    def partitioned_split(
        self, name: str, schema: StructType | str, partition_col: str
    ) -> PartitionedSplit:
        return PartitionedSplit(
            self,
            self.partitioned(CANONICAL, name, schema, partition_col),
            self.partitioned(ERROR, error_dataset_name(name), schema, partition_col),
        )

    def _adopt(
        self, staging: StagedRecords, staged_partition: Any, zone: str, name: str
    ) -> DataFrame:
        path = self.path(zone, name)
        table = self.database and self.table_name(name)
        catalog = self.spark.catalog
        if (
            table
            and catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} is no external table, and dropping it would delete its data"
            )
        staging.move(zone, staged_partition, path)
        if table is None:
            return self.spark.read.schema(staging.schema).parquet(path)
        self._create_database()
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        catalog.createTable(table, self._location(path), "parquet", staging.schema)
        return self._expose(name)

    def _location(self, path: str) -> str:
        # The catalog would resolve a relative path against its warehouse directory.
        return storage.qualify_path(self.spark, path)

    def _create_database(self) -> None:
        # Keep the database location separate so that dropping it does not delete the datasets.
        database_dir = (
            f"{self.root.rstrip('/')}/_catalog/{to_path_segment(self.database)}.db"
        )
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION :folder"
        )
        self.spark.sql(statement, args={"folder": self._location(database_dir)})

    def _expose(self, name: str) -> DataFrame:
        table_df = self.spark.table(self.table_name(name))
        table_df.createOrReplaceTempView(name.rsplit("/", 1)[-1])
        return table_df


@dataclass(frozen=True)
class PartitionedSplit:
    """A canonical and an error dataset that share a partition column and are loaded together."""

    lake: Lake
    canonical: PartitionedTable
    error: PartitionedTable

    def replace(self, records: DataFrame, partitions: Collection[Any]) -> None:
        """Overwrite the given partitions in both zones, even in a zone that receives no rows."""
        with self.lake.staged(records, self.canonical.partition) as staging:
            names = partition_names([*partitions, *staging.values])
            if {None, ""} <= names:
                raise ValueError(
                    "null and the empty text would share one partition folder"
                )
            map_concurrently(
                self.lake.spark, lambda name: self._move(staging, name, name), names
            )

    def write_partition(self, records: DataFrame, partition: Any) -> None:
        """Overwrite a single partition in both zones with ``records``."""
        with self.lake.staged(records.drop(self.canonical.partition)) as staging:
            self._move(staging, None, partition)

    def read(self) -> Split:
        return Split(self.canonical.read(), self.error.read())

    def read_with_zone(self) -> DataFrame:
        """Return the union of both datasets, with a ``zone`` column identifying the source."""
        valid_df, invalid_df = self.read()
        return valid_df.withColumn("zone", F.lit(CANONICAL)).union(
            invalid_df.withColumn("zone", F.lit(ERROR))
        )

    def _move(
        self, staging: StagedRecords, staged_partition: Any, target_partition: Any
    ) -> None:
        for zone, table in ((CANONICAL, self.canonical), (ERROR, self.error)):
            staging.move(zone, staged_partition, table.folder(target_partition))
