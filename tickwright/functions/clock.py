"""Epoch-based timestamp arithmetic, so that results do not depend on the session time zone."""

import zoneinfo
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    split,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    try_make_timestamp,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The first epoch millisecond of year 1 and the last of year 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide, rounding towards negative infinity. Exact over the whole bigint range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def interval_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned interval containing a timestamp."""
    return floor_div(unix_micros(timestamp), to_micros(interval))


def interval_start(index: Column, interval: timedelta) -> Column:
    """Return the start of the epoch-aligned interval with the given index."""
    return timestamp_micros(index.cast("long") * to_micros(interval))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(interval))))


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, ignoring local clock changes such as DST."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week (Monday = 1, Sunday = 7). The epoch was a Thursday."""
    return (pmod(interval_index(timestamp, DAY) + 3, lit(7)) + 1).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return utc_weekday(timestamp) >= 6


def time_of_day(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units elapsed since midnight UTC."""
    return pmod(interval_index(timestamp, unit), lit(DAY // unit)).cast("int")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return timestamp_millis(
        when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
    )


def wall_clock_as_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    since_epoch = timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def is_iana_zone(zone_name: Column) -> Column:
    """Check whether a name is an IANA time zone known to Spark. Bare offsets are rejected."""
    if not (zones := zoneinfo.available_timezones()):
        raise RuntimeError("no time zones are installed; install the package tzdata")
    iana_zones = split(lit(",".join(sorted(zones))), ",")
    probe_timestamp = try_make_timestamp(*map(lit, (2000, 1, 1, 0, 0, 0)), zone_name)
    return array_contains(iana_zones, zone_name) & probe_timestamp.isNotNull()
