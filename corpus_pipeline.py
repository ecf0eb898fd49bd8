"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and its result is materialized as Parquet
in the shared directory before the next stage reads it. The stage's input and intermediate tables
are then released.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokelake.llm import jobs
from spokelake.llm.tables import read_table
from spokelake.workspace import materialize_and_cleanup

STAGES = [
    ("quality", jobs.keep_good_quality),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("decontamination", jobs.drop_contaminated),
    ("secrets", jobs.redact_secrets),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_and_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
