"""Arithmetic on ``timestamp_ntz`` values in UTC.

``date_trunc`` and ``unix_seconds`` first convert these values to the session time zone, which
shifts timestamps that fall in a daylight-saving gap. Nothing here depends on that setting.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800


def timestamp_literal(value: datetime) -> Column:
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def utc_now() -> Column:
    return timestamp_to_ntz(F.current_timestamp())


def add_seconds(time: Column, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated towards zero."""
    return (end - start).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def period_index(time: Column, seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``time``. Weeks start on Monday."""
    elapsed = seconds_between(timestamp_literal(datetime.min), time)
    return F.call_function("div", elapsed, F.lit(seconds))


def period_start(time: Column, seconds: int) -> Column:
    """Truncate ``time`` to the start of the fixed-length period containing it."""
    return add_seconds(
        timestamp_literal(datetime.min), period_index(time, seconds) * seconds
    )


def whole_seconds(time: Column) -> Column:
    return period_start(time, 1)


def ntz_to_timestamp(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type that watermarks require."""
    return F.timestamp_micros(
        micros_between(timestamp_literal(datetime(1970, 1, 1)), time)
    )


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    epoch = timestamp_literal(datetime(1970, 1, 1))
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
