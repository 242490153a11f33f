"""Time expressions that are independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and timestamp casts depend on the session time zone, so
these helpers use integer seconds since 1970 instead. *Epoch seconds* are measured in UTC and
*local seconds* in local wall-clock time. Integers are also the cheapest grouping and sort keys, so
operators convert to timestamps only after reducing the row count.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_S = 1_000_000

# Limit on seconds to avoid overflowing a timestamp's 64-bit microsecond value.
_MAX_SECONDS = 9_000_000_000_000


def instant(epoch_s: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    seconds = _column(epoch_s)
    return F.timestamp_seconds(
        F.when(seconds.between(-_MAX_SECONDS, _MAX_SECONDS), seconds)
    )


def to_local_seconds(timestamp: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to local seconds in ``time_zone``."""
    return F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_to_timestamp_ntz(local_s: Column | str) -> Column:
    """Convert local seconds to a ``timestamp_ntz``."""
    return F.timestamp_add(
        "SECOND", local_s, timestamp_ntz_literal(datetime(1970, 1, 1))
    )


def timestamp_ntz_to_seconds(local_time: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to integer local seconds."""
    return (_column(local_time) - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "long"
    )


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    value = _column(value)
    return value - F.pmod(value, step)


def seconds_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, or local seconds to a local date."""
    return F.date_from_unix_date(F.floor(_column(seconds) / DAY_S))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return seconds_to_date(F.unix_seconds(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(floor_to_multiple(F.unix_seconds(timestamp), HOUR_S))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddTHHmmss`` in UTC, truncating fractional seconds."""
    return F.translate(
        seconds_to_timestamp_ntz(F.unix_seconds(timestamp)).cast("string"), " -:", "T"
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a ``yyyyMMddTHHmmss`` string as a UTC timestamp, returning null for invalid input."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssX"))


def count_minute_boundaries(start_s: Column | str, end_s: Column | str) -> Column:
    """Count the minute boundaries between two times, e.g. 1 for 10:00:59 to 10:01:00."""
    return F.floor(_column(end_s) / MINUTE_S) - F.floor(_column(start_s) / MINUTE_S)


def is_weekend(local_time: Column | str) -> Column:
    """Check whether a local time falls on a Saturday or Sunday."""
    return F.weekday(local_time) >= 5


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
