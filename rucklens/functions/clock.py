"""Time arithmetic in integer microseconds since the epoch.

Integers keep range boundaries exact and make results independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def instant(microseconds: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + microseconds * MICROSECOND


def floor_datetime(timestamp: datetime, period: timedelta) -> datetime:
    """Round ``timestamp`` down to a multiple of ``period`` since the epoch."""
    return timestamp - (timestamp - EPOCH) % period


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def ceil_to(value: Column, step: int) -> Column:
    """Round ``value`` up to a multiple of ``step``."""
    return value + F.pmod(-value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. Exact for every 64-bit integer."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other ``period``."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), to_micros(period)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
