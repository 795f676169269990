"""Date and time arithmetic that is independent of the session time zone.

Event times are wall-clock times without a time zone (`timestamp_ntz`); load times are instants
(`timestamp`). Casts between the two, `date_trunc` and `timestamp_diff` all depend on the session
time zone, so the library uses these expressions instead.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    make_dt_interval,
    pmod,
    timestamp_micros,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(value: date | datetime) -> int:
    """Convert to Unix epoch microseconds, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return (value - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert Unix epoch microseconds to a UTC datetime; the inverse of `epoch_micros`."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a literal to compare with load times; see `epoch_micros` for the conversion rules."""
    return timestamp_micros(lit(epoch_micros(value)))


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a literal to compare with event times, treating dates as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports ancient dates from faulty clocks."""
    return lit(day.isoformat()).cast("date")


def utc_clock_time(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC wall-clock time as `timestamp_ntz`."""
    return timestamp_ntz_literal(_EPOCH.date()) + unix_micros(timestamp) * interval(
        timedelta.resolution
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return utc_clock_time(timestamp).cast("date")


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(3_600_000_000)))


def truncate_to_hour(timestamp_ntz: Column) -> Column:
    """Truncate a `timestamp_ntz` to the start of its hour."""
    return start_of_day(timestamp_ntz.cast("date")) + make_dt_interval(
        hours=hour(timestamp_ntz)
    )


def start_of_day(day: Column) -> Column:
    """Return midnight on the given date as `timestamp_ntz`."""
    return day.cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from one `timestamp_ntz` to another, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp_ntz: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a `timestamp_ntz`."""
    if width <= timedelta(0):
        raise ValueError(f"The width of a time slot must be positive, not {width}")
    return call_function(
        "div", timestamp_ntz - timestamp_ntz_literal(date.min), interval(width)
    )
