"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from gaugeline.model import MAX_EPOCH_SECONDS

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A timestamp column, a column name, a datetime literal, or None for the current processing time.
Time = Column | str | datetime | None


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def as_timestamp(time: Time) -> Column:
    """Convert ``time`` to a timestamp column."""
    if time is None:
        return current_timestamp()
    if isinstance(time, datetime):
        if time.tzinfo is None:
            raise ValueError(f"{time} needs a time zone")
        return lit(time)
    return col(time) if isinstance(time, str) else time


def epoch_micros(time: Time) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    return unix_micros(as_timestamp(time))


def is_usable_epoch(seconds: Column) -> Column:
    """Check whether a device's epoch seconds are in the valid range. False for NaN."""
    return (seconds >= 0) & (seconds < MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to microseconds, or null if invalid."""
    return when(is_usable_epoch(seconds), seconds.try_cast("timestamp"))


def shift(time: Time, offset: timedelta) -> Column:
    """Add ``offset``, which may be negative, to ``time``."""
    return timestamp_micros(epoch_micros(time) + to_micros(offset))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(time: Time, width: timedelta) -> Column:
    """Return the epoch-based index of the period of length ``width`` that contains ``time``."""
    return floor_div(epoch_micros(time), to_micros(width))


def period_start(period_index: Column, width: timedelta) -> Column:
    """Return the start timestamp for an index returned by :func:`period_number`."""
    return timestamp_micros(period_index * to_micros(width))


def floor_time(time: Time, width: timedelta) -> Column:
    """Round ``time`` down to the start of its period of length ``width``."""
    micros = epoch_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(width))))


def utc_date(time: Time) -> Column:
    """Return the UTC calendar date of ``time``."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def micros_between(start: Time, end: Time) -> Column:
    """Return ``end - start`` in microseconds."""
    return epoch_micros(end) - epoch_micros(start)


def millis_between(start: Time, end: Time) -> Column:
    """Return ``end - start`` in fractional milliseconds."""
    return micros_between(start, end) / 1e3


def seconds_between(start: Time, end: Time) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def whole_seconds_between(start: Time, end: Time) -> Column:
    """Return ``end - start`` in seconds, truncating each to a whole second first."""
    return unix_seconds(as_timestamp(end)) - unix_seconds(as_timestamp(start))


def compute_watermark(max_event_time: Time, lateness: timedelta) -> Column:
    """Compute a stream's watermark from the maximum event time seen and the allowed lateness.

    Spark tracks watermarks at millisecond precision.
    """
    return shift(floor_time(max_event_time, MILLISECOND), -lateness)
