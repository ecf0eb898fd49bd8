"""Scratch storage, lineage truncation and concurrent Spark actions.

Intermediate results are written to the shared folder configured by ``spark.checkpoint.dir``, so
they survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokelake import storage

MAX_CONCURRENT_ACTIONS = 6

_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch")

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="spokelake-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/spokelake/{storage.generate_unique_name(label)}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new folder path, registered with the innermost :func:`scratch_scope`, if any."""
    path = new_shared_path(spark, "scratch")
    _SCRATCH_FOLDERS.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created inside the block."""
    token = _SCRATCH_FOLDERS.set(scratch_paths := [])
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for path in scratch_paths:
            storage.delete_owned_path(spark, path)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`materialize`, but also delete the intermediate tables created by ``compute``."""
    path = new_scratch_folder(spark)
    with scratch_scope(spark):
        return _store(compute(), path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet in the shared folder and reading it back.

    Unlike a checkpoint, this gives downstream plans accurate size statistics and column pruning.
    """
    return _store(rows, new_scratch_folder(rows.sparkSession))


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    On failure, pending actions are cancelled and the error is raised once running actions finish.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
