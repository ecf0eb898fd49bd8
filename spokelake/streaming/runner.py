"""Helpers for running streaming jobs and replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokelake import storage
from spokelake.functions.times import timestamp_ntz_literal
from spokelake.operators.frames import union_all
from spokelake.sinks.lake import STATE, Lake
from spokelake.workspace import new_shared_path, map_concurrently

REPLAY_WAVES = 3

# Parsing text costs far more than reading it, so use small row groups to increase parallelism.
_INBOX_OPTIONS = {"parquet.block.size": str(4 * 2**20)}


@dataclass(frozen=True)
class ReplaySource:
    """A batch DataFrame to replay and the name of its arrival timestamp column."""

    rows: DataFrame
    arrival: str


def build_batch_writer(
    stream: DataFrame, sink: Callable[[DataFrame, int], None], lake: Lake, name: str
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``sink`` and checkpoints to the lake."""
    return stream.writeStream.foreachBatch(sink).option(
        "checkpointLocation", lake.folder(STATE, f"{name}_progress")
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    job: Callable[..., DataStreamWriter],
    *sources: ReplaySource,
    waves: int = REPLAY_WAVES,
) -> None:
    """Backfill a job by replaying the sources in arrival order, in waves of roughly equal size.

    ``job`` receives one stream per source. It stops after each wave and restarts from its
    checkpoint, as it would under a scheduler. Each call creates a new stream and needs a fresh lake.
    """
    spark = sources[0].rows.sparkSession
    bounds = _compute_wave_bounds(sources, waves)

    def stage_waves(source: ReplaySource) -> str:
        """Write all waves in one pass, so that delivering a wave is just a directory rename."""
        replay_dir = new_shared_path(spark, "replay")
        with_wave = source.rows.withColumn("wave", _assign_wave(source.arrival, bounds))
        with_wave.write.options(**_INBOX_OPTIONS).partitionBy("wave").parquet(
            f"{replay_dir}/waiting"
        )
        storage.write_text(spark, f"{replay_dir}/inbox/_opened", "")
        return replay_dir

    replay_dirs = map_concurrently(spark, stage_waves, sources)
    for wave in range(len(bounds) + 1):
        streams = []
        for source, replay_dir in zip(sources, replay_dirs):
            if storage.exists(
                spark, staged_path := f"{replay_dir}/waiting/wave={wave}"
            ):
                storage.move(spark, staged_path, f"{replay_dir}/inbox/{wave}")
            reader = spark.readStream.schema(source.rows.schema)
            streams.append(
                reader.parquet(f"{replay_dir}/inbox", recursiveFileLookup=True)
            )
        run_available_now(job(*streams))
    for replay_dir in replay_dirs:
        storage.delete_owned_path(spark, replay_dir)


def _compute_wave_bounds(sources: Sequence[ReplaySource], waves: int) -> list[str]:
    """Return the arrival time at which each wave after the first begins."""
    arrivals = union_all(
        source.rows.select(F.col(source.arrival).alias("at")) for source in sources
    )
    quantiles = [wave / waves for wave in range(1, waves)]
    bounds = arrivals.agg(
        F.percentile_approx("at", quantiles, 100).cast("array<string>")
    ).first()[0]
    return sorted(set(bounds or []))


def _assign_wave(arrival_col: str, bounds: list[str]) -> Column:
    """Return each row's wave index. Rows with a null arrival time go in the last wave."""
    wave_index = sum(
        (
            (F.col(arrival_col) >= timestamp_ntz_literal(bound)).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    )
    return F.coalesce(wave_index, F.lit(len(bounds)))
