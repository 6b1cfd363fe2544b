"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

All arithmetic uses intervals. Spark's timestamp functions first convert naive values to the
session time zone, which would shift timestamps that fall into a daylight-saving gap.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropmart.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The business runs on India Standard Time, UTC+05:30 all year.
LOCAL_OFFSET = timedelta(hours=5, minutes=30)

_ORIGIN = datetime.min


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to milliseconds."""
    now = datetime.now(timezone.utc)
    return now.replace(tzinfo=None, microsecond=now.microsecond // 1000 * 1000)


def time_literal(value: date | None) -> Column:
    """Create a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def to_local(utc_timestamp: ColumnOrName, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Convert a UTC timestamp to local wall-clock time."""
    return as_column(utc_timestamp) + offset


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the signed difference ``end - start`` in whole units, truncated toward zero."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(unit))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return elapsed(start, end, MICROSECOND) / (MINUTE / MICROSECOND)


def time_slot(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return elapsed(time_literal(_ORIGIN), timestamp, width)


def round_to_millis(timestamp: ColumnOrName) -> Column:
    """Round a timestamp to the nearest millisecond, half up."""
    origin = time_literal(_ORIGIN)
    return origin + F.lit(MILLISECOND) * elapsed(
        origin - MILLISECOND / 2, timestamp, MILLISECOND
    )
