"""UTC time buckets computed from microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Window length of the click counts, in seconds.
WINDOW_SECONDS = 10


def floor_micros(ts: Column, step_micros: int) -> Column:
    """Microseconds since the epoch of ``ts`` rounded down to a multiple of ``step_micros``."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(step_micros))


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``."""
    return F.timestamp_micros(floor_micros(ts, seconds * MICROS_PER_SECOND))


def hour_start(ts: Column) -> Column:
    """``ts`` rounded down to the UTC hour."""
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_HOUR))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of ``ts`` as a DATE."""
    days = (floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
