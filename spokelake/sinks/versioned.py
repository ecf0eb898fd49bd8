"""Publish a canonical and an error dataset atomically, as numbered versions.

Every load writes new directories, which stay invisible to readers until a manifest references them.
Creating that manifest is the atomic commit, so readers see both zones of a load or neither. Data is
never overwritten: old versions stay readable, and a rollback just commits another manifest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spokelake import storage
from spokelake.operators.frames import empty_dataframe
from spokelake.operators.split import split
from spokelake.sinks.lake import (
    CANONICAL,
    ERROR,
    STATE,
    Lake,
    to_path_segment,
    error_dataset_name,
)
from spokelake.workspace import cached


@dataclass(frozen=True)
class Load:
    """A manifest entry: one revision of a period, and its folder in both zones."""

    period: str
    revision: int
    folder: str


@dataclass(frozen=True)
class VersionedSplit:
    """The versioned dataset ``name`` and its error dataset. Concurrent writers are not supported."""

    lake: Lake
    name: str
    schema: StructType

    def latest(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        manifest_names = storage.list_file_names(self.lake.spark, self._history())
        return max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=0
        )

    def loads(self, version: int | None = None) -> list[Load]:
        """Return the loads in a version, by default the latest."""
        version = self.latest() if version is None else version
        if version == 0:
            return []
        manifest = storage.read_text(self.lake.spark, self._manifest(version))
        return [Load(**load) for load in json.loads(manifest)]

    def published(self) -> set[tuple[str, int]]:
        """Return every (period, revision) ever committed, including those rolled back."""
        history = (self.loads(version + 1) for version in range(self.latest()))
        return {(load.period, load.revision) for loads in history for load in loads}

    def read(
        self, zone: str, version: int | None = None, period: str | None = None
    ) -> DataFrame:
        """Read a zone as of a version. If ``period`` is given, only its files are listed."""
        loads = [load for load in self.loads(version) if period in (None, load.period)]
        if not loads:
            return empty_dataframe(self.lake.spark, self.schema)
        paths = [self._path(zone, load) for load in loads]
        return self.lake.spark.read.schema(self.schema).parquet(*paths)

    def publishing(
        self, records: DataFrame, period: str, revision: int
    ) -> Iterator[str]:
        """Replace a period step by step, yielding each zone once it is written.

        The new version is only committed once the generator is exhausted. Existing versions are
        never modified.
        """
        base_version = self.latest()
        new_load = Load(
            period, revision, f"{to_path_segment(period)}-{revision}-{uuid.uuid4().hex}"
        )
        with cached(records):
            valid_df, invalid_df = split(records)
            for zone, df in (
                (CANONICAL, valid_df),
                (ERROR, invalid_df.hint("rebalance")),
            ):
                df.write.parquet(self._path(zone, new_load))
                yield zone
        retained_loads = [
            load for load in self.loads(base_version) if load.period != period
        ]
        self._commit(base_version + 1, [*retained_loads, new_load])

    def publish(self, records: DataFrame, period: str, revision: int) -> None:
        """Commit a new version in which ``records`` replace the contents of ``period``."""
        for _ in self.publishing(records, period, revision):
            pass

    def roll_back(self, target_version: int) -> None:
        """Commit a new version identical to ``target_version``. No data is read or copied."""
        self._commit(self.latest() + 1, self.loads(target_version))

    def _commit(self, version: int, loads: list[Load]) -> None:
        manifest = json.dumps([asdict(load) for load in loads], indent=1)
        storage.write_text_atomically(
            self.lake.spark, self._manifest(version), manifest
        )

    def _history(self) -> str:
        return self.lake.folder(STATE, f"{self.name}_versions")

    def _manifest(self, version: int) -> str:
        return f"{self._history()}/{version:09d}.json"

    def _path(self, zone: str, load: Load) -> str:
        name = {CANONICAL: self.name, ERROR: error_dataset_name(self.name)}[zone]
        return self.lake.folder(zone, f"{name}_versions", f"load-{load.folder}")
