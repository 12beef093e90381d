"""Arithmetic on timestamps without a time zone (timestamp_ntz).

`date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone and shift timestamps that
fall in a daylight saving gap. These functions are independent of the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_EPOCH = "1970-01-01"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for audit rows and report names."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: str | datetime) -> Column:
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    return F.expr(f"INTERVAL {hours:d} HOURS")


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, so consecutive hours are consecutive integers."""
    return F.unix_date(timestamp.cast("date")).cast("bigint") * HOURS_PER_DAY + F.hour(
        timestamp
    )


def day_start_epoch_hour(day: date) -> int:
    """Return the epoch hour at the start of the given day."""
    return (day - date.fromisoformat(_EPOCH)).days * HOURS_PER_DAY


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of the given epoch hour."""
    return timestamp_literal(_EPOCH) + hours_interval(1) * epoch_hour


def hour_of_day(epoch_hour: Column) -> Column:
    return F.pmod(epoch_hour, F.lit(HOURS_PER_DAY))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`, negative if `end` is earlier."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")
