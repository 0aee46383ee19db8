"""Date and time arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def duration_to_micros(duration: timedelta) -> int:
    """Return a duration in microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. A naive ``dt`` is interpreted as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit(duration_to_micros(aware_dt - _EPOCH)))


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, with no time zone conversion."""
    return lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + duration_to_micros(duration))


def timestamp_ntz_to_micros(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, interpreting it as UTC."""
    seconds = (timestamp_ntz - timestamp_ntz_literal(_EPOCH)).cast("decimal(20,6)")
    return (seconds * duration_to_micros(timedelta(seconds=1))).cast("bigint")


def _floor_micros(timestamp: Column | str, unit: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(duration_to_micros(unit)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_micros(_floor_micros(timestamp, timedelta(hours=1)))


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's date in UTC."""
    day = timedelta(days=1)
    return date_from_unix_date(
        (_floor_micros(timestamp, day) / duration_to_micros(day)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")
