"""Distribute this package to the executors for the few steps that run Python there."""

from __future__ import annotations

import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from io import BytesIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokelake import storage
from spokelake.workspace import new_shared_path

Batches = Iterator[pa.RecordBatch]

_SHIPPED_APPLICATIONS: weakref.WeakSet = weakref.WeakSet()
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make spokelake importable on the executors, once per application."""
    package_dir = Path(__file__).resolve().parent
    buffer = BytesIO()
    with _SHIPPING_LOCK:
        if spark.sparkContext in _SHIPPED_APPLICATIONS or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for file in sorted(package_dir.rglob("*.py")):
                zip_file.write(file, file.relative_to(package_dir.parent))
        path = new_shared_path(spark, "package") + ".zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
        _SHIPPED_APPLICATIONS.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply one of its functions with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
