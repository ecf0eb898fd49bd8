"""Versioned tables and snapshot reads: manifests list files, deletion vectors mask deleted rows."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spokelake import storage
from spokelake.functions.columns import column
from spokelake.operators.frames import empty_dataframe
from spokelake.operators.lookup import fits_broadcast
from spokelake.operators.split import CANONICAL
from spokelake.sinks.fan_out import key_of
from spokelake.tables.log import DELETIONS, MANIFEST, CommitLog, Lease, Part, Version

_DELETION_VECTOR_SCHEMA = "file string, partition string, word bigint, bits bigint"
_PAGE_OVERHEAD_BYTES, _WORD_BYTES = 128, 16


class ExpiredVersionError(LookupError):
    """The version was expired by a cleanup, and its files may have been deleted."""


def file_name_column() -> Column:
    """Return a scanned row's source file, as ``<write>/data/<zone>/<partition>/<name>``."""
    return F.substring_index("_metadata.file_path", "/", -5).alias("file")


def file_zone_column() -> Column:
    return F.expr("substring_index(split_part(file, '/', 3), '=', -1) AS zone")


def file_partition_column() -> Column:
    return F.expr("substring_index(split_part(file, '/', 4), '=', -1) AS partition")


def _page_column(word_index: Column | str) -> Column:
    return F.shiftright(word_index, 6).alias("page")


def _compute_page_bytes(bitmaps_df: DataFrame) -> DataFrame:
    """Estimate the in-memory size of each file's bitmaps, as ``page_bytes``."""
    overhead_bytes = F.count_distinct(_page_column("word")) * (
        _PAGE_OVERHEAD_BYTES + F.octet_length("file")
    )
    return bitmaps_df.groupBy("file").agg(
        (overhead_bytes + _WORD_BYTES * F.count("*")).alias("page_bytes")
    )


@dataclass(frozen=True)
class Table:
    """A versioned table, with its schema as of the time it was created or opened.

    If ``schema`` includes the corrupt record column, corrupt records are stored in the error zone.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None
    """A low-cardinality partition column, such as a month."""
    ranged: tuple[str, ...]
    """The columns with per-file min/max statistics."""
    stored_names: tuple[str, ...] | None = None
    """Physical column names, set once the schema has evolved. A physical name never changes."""

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str | None = None,
        ranged: Sequence[str] = (),
    ) -> Table:
        """Create the table at ``path`` if it does not exist. Raise if its definition differs."""
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        table_schema = StructType(
            [StructField(field.name, field.dataType) for field in parsed_schema]
        )
        definition = {
            "schema": table_schema.jsonValue(),
            "partition": partition,
            "ranged": [*ranged],
        }
        if not storage.claim(spark, f"{path}/definition", json.dumps(definition)):
            raise ValueError(f"the table at {path} has another definition")
        return cls(spark, path, table_schema, partition, tuple(ranged))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open the table at ``path`` with its latest schema."""
        return cls._defined(spark, path, None).snapshot().table

    @classmethod
    def _defined(
        cls, spark: SparkSession, path: str, definition: dict[str, Any] | None
    ) -> Table:
        metadata = definition or json.loads(
            storage.read_claim(spark, f"{path}/definition")
        )
        schema = StructType.fromJson(metadata["schema"])
        physical_names = tuple(metadata.get("stored_names", ()))
        return cls(
            spark,
            path,
            schema,
            metadata["partition"],
            tuple(metadata["ranged"]),
            physical_names or None,
        )

    @property
    def definition(self) -> dict[str, Any]:
        """The table definition as serialized in the commit log."""
        return {
            "schema": self.schema.jsonValue(),
            "partition": self.partition,
            "ranged": [*self.ranged],
            "stored_names": [*self.stored.values()],
        }

    @property
    def stored(self) -> dict[str, str]:
        """The mapping from logical to physical column names."""
        return dict(zip(self.schema.names, self.stored_names or self.schema.names))

    @property
    def stored_schema(self) -> StructType:
        """The physical read schema, compatible with the data files of every version so far."""
        physical_names = self.stored
        return StructType(
            [StructField(physical_names[x.name], x.dataType) for x in self.schema]
        )

    def stored_row(self) -> Column:
        """Return a data file's columns as a ``row`` struct with logical field names."""
        return F.struct(
            *(column(x).alias(name) for name, x in self.stored.items())
        ).alias("row")

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/log")

    def lease(self, write_id: str) -> Lease:
        return Lease(self.log, f"{self.path}/writers/{write_id}")

    def in_writes(self, *segments: str) -> str:
        return "/".join([self.path, "writes", *segments])

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of ``version`` (default: latest), isolated from later commits."""
        if version is not None and 0 < version <= self.log.expired():
            raise ExpiredVersionError(f"version {version} of {self.path} has expired")
        commit = self.log.latest() if version is None else self.log.read(version)
        has_original_schema = commit.definition is None and self.stored_names is None
        table = (
            self
            if has_original_schema
            else self._defined(self.spark, self.path, commit.definition)
        )
        return Snapshot(table, commit, frozenset(commit.parts))

    def read(self, zone: str = CANONICAL) -> DataFrame:
        return self.snapshot().read(zone)


@dataclass(frozen=True)
class Snapshot:
    """A view of some or all parts of one table version. ``table`` has that version's schema."""

    table: Table
    version: Version
    parts: frozenset[Part]

    def only(self, partitions: Collection[Any]) -> Snapshot:
        """Prune to the given partition values. Manifests of unrelated writes are not opened."""
        partition_keys = set(map(key_of, partitions))
        return self.of_parts(
            part for part in self.parts if part.partition in partition_keys
        )

    def of_parts(self, parts: Iterable[Part]) -> Snapshot:
        return replace(self, parts=frozenset(parts))

    def files(self) -> DataFrame:
        """List each data ``file`` with its ``zone``, ``partition``, ``rows`` and ``bytes``.

        Min/max statistics, if tracked, are in the ``low`` and ``high`` structs, by physical name.
        """
        manifest_ddl = (
            "file string, zone string, partition string, rows bigint, bytes bigint"
        )
        if self.table.ranged:
            physical_schema = self.table.stored_schema
            physical_names = self.table.stored
            stats_ddl = StructType(
                [physical_schema[physical_names[name]] for name in self.table.ranged]
            ).toDDL()
            manifest_ddl += f", low struct<{stats_ddl}>, high struct<{stats_ddl}>"
        return self._listed(MANIFEST, manifest_ddl)

    def deletions(self) -> DataFrame:
        """Return the deletion vectors, as one ``bits`` mask per ``file`` and 64-row ``word``."""
        bitmaps_by_word = self._listed(DELETIONS, _DELETION_VECTOR_SCHEMA).groupBy(
            "file", "partition", "word"
        )
        return bitmaps_by_word.agg(F.bit_or("bits").alias("bits"))

    def read(self, zone: str = CANONICAL) -> DataFrame:
        return self.scan(self.files().filter(F.col("zone") == zone)).select("row.*")

    def files_overlapping(self, **ranges: tuple[Any, Any]) -> DataFrame:
        """Return the canonical files that may contain rows within each column's inclusive range."""
        physical_names = self.table.stored
        overlap_predicates = (
            (F.col("low")[physical_names[name]] <= upper)
            & (F.col("high")[physical_names[name]] >= lower)
            for name, (lower, upper) in ranges.items()
            if name in self.table.ranged
        )
        return self.files().filter(
            reduce(and_, overlap_predicates, F.col("zone") == CANONICAL)
        )

    def lookup(self, **ranges: tuple[Any, Any]) -> DataFrame:
        """Return the valid rows within each column's inclusive range, using file skipping."""
        return self.scan_within(**ranges).select("row.*")

    def scan_within(self, **ranges: tuple[Any, Any]) -> DataFrame:
        """Return the same rows as :meth:`lookup`, with the output schema of :meth:`scan`."""
        range_predicates = (
            F.col("row")[name].between(*bounds) for name, bounds in ranges.items()
        )
        scan_df = self.scan(self.files_overlapping(**ranges))
        return scan_df.filter(reduce(and_, range_predicates, F.lit(True)))

    def scan(self, files_df: DataFrame) -> DataFrame:
        """Read each live ``row`` of the given files, with its ``file`` and row index (``place``).

        File names are collected to the driver because Spark's file source needs them there. Only
        files with deleted rows are joined with the deletion vectors.
        """
        if not any(part.kind == DELETIONS for part in self.parts):
            return self.scan_stored(files_df)
        deletions_df = self.deletions()
        file_stats = (
            files_df.select("file")
            .join(_compute_page_bytes(deletions_df), "file", "left")
            .collect()
        )
        unmasked_df = self._placed(
            [row.file for row in file_stats if not row.page_bytes]
        )
        masked_df = self._marked(
            [row for row in file_stats if row.page_bytes], deletions_df, False
        )
        return unmasked_df.union(masked_df)

    def scan_stored(self, files_df: DataFrame) -> DataFrame:
        """Like :meth:`scan`, but include deleted rows."""
        return self._placed([row.file for row in files_df.select("file").collect()])

    def scan_marked(self, bitmaps_df: DataFrame) -> DataFrame:
        """Like :meth:`scan`, but read the rows set in bitmaps shaped like :meth:`deletions`."""
        file_stats = (
            self.files()
            .select("file")
            .join(_compute_page_bytes(bitmaps_df), "file")
            .collect()
        )
        return self._marked(file_stats, bitmaps_df, True)

    def _marked(
        self, file_stats: list[Row], bitmaps_df: DataFrame, is_set: bool
    ) -> DataFrame:
        """Read the rows of the given files whose bit equals ``is_set``.

        A page holds the bitmap words for 4,096 rows, at about a third of a byte per row when full.
        Pages are broadcast if they fit, which avoids shuffling the rows. Otherwise a sort-merge
        join is used, where each join key covers at most one page of rows.
        """
        file_names = [row.file for row in file_stats]
        pages_df = (
            bitmaps_df.filter(F.col("file").isin(file_names))
            .groupBy("file", _page_column("word"))
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
                    "words"
                )
            )
        )
        can_broadcast = fits_broadcast(
            pages_df, sum(row.page_bytes for row in file_stats)
        )
        bits_sql = "coalesce(try_element_at(words, shiftright(place, 6)), 0L)"
        return (
            self._placed(file_names)
            .select("*", _page_column(F.shiftright("place", 6)))
            .join(
                F.broadcast(pages_df) if can_broadcast else pages_df.hint("merge"),
                ["file", "page"],
                "left",
            )
            .filter(f"getbit({bits_sql}, int(place & 63)) = {int(is_set)}")
            .select("row", "file", "place")
        )

    def _placed(self, file_names: list[str]) -> DataFrame:
        spark = self.table.spark
        schema = self.table.schema
        if not file_names:
            scan_schema = (
                StructType()
                .add("row", schema)
                .add("file", "string")
                .add("place", "long")
            )
            return empty_dataframe(spark, scan_schema)
        reader = spark.read.schema(self.table.stored_schema)
        df = reader.parquet(*map(self.table.in_writes, file_names))
        row_index = F.col("_metadata.row_index").alias("place")
        return df.select(self.table.stored_row(), file_name_column(), row_index)

    def _listed(self, kind: str, schema_ddl: str) -> DataFrame:
        """Read the manifest or deletion vector entries that are live in this snapshot."""
        parts = [part for part in self.parts if part.kind == kind]
        if not parts:
            return empty_dataframe(self.table.spark, schema_ddl)
        folders = sorted({self.table.in_writes(part.write, kind) for part in parts})
        entries_df = self.table.spark.read.schema(
            f"{schema_ddl}, write string"
        ).parquet(*folders)
        live_part_keys = [f"{part.write}/{part.partition}" for part in parts]
        return entries_df.filter(
            F.concat_ws("/", "write", "partition").isin(live_part_keys)
        ).drop("write")
