"""Split parsed records into valid and corrupt sets."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokelake.sources.schemas import CORRUPT_RECORD_COLUMN

CANONICAL, ERROR = "canonical", "error"


class Split(NamedTuple):
    """Valid and corrupt records. Both have the same schema, including the corrupt record column."""

    good: DataFrame
    bad: DataFrame


def is_bad() -> Column:
    return F.col(CORRUPT_RECORD_COLUMN).isNotNull()


def record_zone(records: DataFrame) -> Column:
    """Return each record's target zone. Without a corrupt record column, all records are valid."""
    is_corrupt = is_bad() if CORRUPT_RECORD_COLUMN in records.columns else F.lit(False)
    return F.when(is_corrupt, ERROR).otherwise(CANONICAL)


def good_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col(CORRUPT_RECORD_COLUMN).isNull())


def bad_records(records: DataFrame) -> DataFrame:
    return records.filter(is_bad())


def split(records: DataFrame) -> Split:
    return Split(good_records(records), bad_records(records))
