"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_LOCAL_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def to_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC. Naive values are treated as UTC, and ``None`` means now."""
    if dt is None:
        return datetime.now(timezone.utc)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that does not depend on the system time zone."""
    return timestamp_micros(lit(to_micros(to_utc(dt) - _EPOCH)))


def timestamp_or_now(now: datetime | None) -> Column:
    """Return ``now`` as a timestamp literal, or the processing time if it is ``None``."""
    return current_timestamp() if now is None else timestamp_literal(now)


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing a timestamp, negative before 1970."""
    return call_function(
        "div", unix_micros(floor_time(timestamp, period)), lit(to_micros(period))
    )


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of a period. Inverse of :func:`period_index`."""
    return timestamp_micros(index.cast("long") * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid. The zone defaults to UTC.

    A plain cast is too permissive: it parses ``2024`` as a year and ``12:30:00`` as a time today.
    """
    zoned_text = when(
        text.rlike(_ISO_LOCAL_PATTERN + _ISO_ZONE_PATTERN + r"\z"), text
    ).when(text.rlike(_ISO_LOCAL_PATTERN + r"\z"), concat(text, lit("Z")))
    return zoned_text.try_cast("timestamp")


def iso_lower_bound(dt: datetime) -> str:
    """Return a lexicographic lower bound for all ISO 8601 timestamps at or after ``dt``.

    ISO strings sort by their local date, which is never more than one day behind UTC.
    """
    return (to_utc(dt) - DAY).date().isoformat()
