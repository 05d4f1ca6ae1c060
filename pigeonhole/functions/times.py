"""UTC timestamp arithmetic.

Timestamps are `timestamp_ntz` values interpreted as UTC. They are never cast to a timezone-aware
type here, so results do not depend on the session time zone or its daylight saving gaps.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pigeonhole.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR

# Spark stores timestamps as 64-bit microseconds (about 292,000 years) and dates as 32-bit days.
_MAX_TIMESTAMP_MILLIS = (2**63 - 1) // 1_000
_MAX_DATE_MILLIS = (2**31 - 1) * MILLIS_PER_DAY


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current UTC time, for jobs that run without an as-of time."""
    return as_utc(datetime.now(UTC))


def timestamp_literal(dt: datetime) -> Column:
    """Build a UTC timestamp literal. `F.lit` would interpret `dt` in the system time zone."""
    return F.lit(as_utc(dt).isoformat(" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal in which a day is always 24 hours."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_HOUR


def epoch_micros(time: Column | str) -> Column:
    """Convert a timestamp to epoch microseconds, which unlike `datetime` cover Spark's range."""
    return micros_between(_epoch(), time)


def epoch_millis(time: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounded down."""
    return floor_div(epoch_micros(time), 1_000)


def micros_to_timestamp(micros: int) -> Column:
    """Build a timestamp literal from epoch microseconds."""
    return F.timestamp_add("MICROSECOND", F.lit(micros), _epoch())


def _clamp(millis: Column | str, limit: int) -> Column:
    millis = _to_column(millis)
    return F.when(millis > limit, limit).when(millis < -limit, -limit).otherwise(millis)


def millis_to_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside Spark's range."""
    millis = _to_column(millis)
    valid_millis = F.when(
        millis.between(-_MAX_TIMESTAMP_MILLIS, _MAX_TIMESTAMP_MILLIS), millis
    )
    return F.timestamp_add("MILLISECOND", valid_millis, _epoch())


def millis_to_clamped_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, clamped to Spark's range to stay comparable."""
    return F.timestamp_add(
        "MILLISECOND", _clamp(millis, _MAX_TIMESTAMP_MILLIS), _epoch()
    )


def millis_to_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, clamped to Spark's range."""
    days = floor_div(_clamp(millis, _MAX_DATE_MILLIS), MILLIS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def to_utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_column(time).cast("date")


def round_to_second(time: Column | str) -> Column:
    """Round a timestamp half up to whole seconds, matching how the source tables store it."""
    micros = micros_between(_epoch(), time) + MICROS_PER_SECOND // 2
    return F.timestamp_add("SECOND", floor_div(micros, MICROS_PER_SECOND), _epoch())
