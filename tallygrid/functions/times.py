"""Local timestamp and duration helpers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygrid.functions.numeric import floor_div

MICROSECONDS_PER_HOUR = 3_600_000_000

_EPOCH = "1970-01-01 00:00:00"


def hours(n_hours: int) -> Column:
    """Build an interval of ``n_hours`` hours for comparison with timestamp differences."""
    return F.make_dt_interval(hours=F.lit(n_hours))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / 60


def local_timestamp(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from a string."""
    return F.lit(text).cast("timestamp_ntz")


def microseconds(timestamp: Column) -> Column:
    """Convert a local timestamp to microseconds since the epoch (1970-01-01)."""
    return (
        (timestamp - local_timestamp(_EPOCH)).cast("decimal(20,6)") * 1_000_000
    ).cast("bigint")


def from_microseconds(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a local timestamp. Inverse of ``microseconds``."""
    return local_timestamp(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * epoch_micros


def epoch_hour(timestamp: Column) -> Column:
    """Convert a local timestamp to hours since the epoch, rounded down."""
    return floor_div(microseconds(timestamp), MICROSECONDS_PER_HOUR)


def hour_start(hour_index: Column) -> Column:
    """Convert an ``epoch_hour`` value to the timestamp at the start of that hour."""
    return from_microseconds(hour_index.cast("bigint") * MICROSECONDS_PER_HOUR)
