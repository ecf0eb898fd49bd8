"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Published timestamps have no time zone and are interpreted as UTC. Spark's ``date_trunc``,
``unix_timestamp`` and ``from_unixtime`` use the session time zone and give wrong results around
its DST transitions. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokelake.functions.columns import as_column

SECONDS_PER_MINUTE = 60
HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * HOUR

# Timestamps are stored as 64-bit microseconds, which overflow slightly above this many seconds.
_MAX_EPOCH_SECONDS = 9 * 10**12


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end)).cast("long")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the exact number of seconds since the Unix epoch as a decimal."""
    return seconds_between(_epoch(), timestamp)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), as_column(timestamp))


def start_of_day(day: Column | str) -> Column:
    """Return midnight at the start of the given date or timestamp's day."""
    return F.to_date(day).cast("timestamp_ntz")


def floor_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds``, such as the minute or the hour."""
    whole_seconds = whole_seconds_between(_epoch(), timestamp)
    return add_seconds(_epoch(), whole_seconds - F.pmod(whole_seconds, F.lit(seconds)))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return a bucket ID that increases with ``timestamp``. Buckets span at least ``seconds``."""
    return F.floor((as_column(timestamp) - _epoch()).cast("long") / seconds)


def is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(timestamp) >= 5


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def epoch_to_text(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, or return null if out of range."""
    seconds = as_column(seconds)
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(in_range, add_seconds(_epoch(), seconds).cast("string"))


def parse_timestamp(text: Column | str, *patterns: str) -> Column:
    """Parse ``text`` with the first matching pattern, or return null. Patterns must omit the zone."""
    utc_text = F.concat(as_column(text), F.lit("Z"))
    attempts = [
        F.try_to_timestamp(utc_text, F.lit(f"{pattern}X")) for pattern in patterns
    ]
    return to_utc_ntz(F.coalesce(*attempts))
