"""UTC timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_to(moment: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of `interval_micros`."""
    micros = unix_micros(moment)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def ceil_to(moment: Column | str, interval_micros: int) -> Column:
    """Round a timestamp up to a multiple of `interval_micros`."""
    return floor_to(add_micros(moment, interval_micros - 1), interval_micros)


def add_micros(moment: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(moment) + micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_day(moment: Column | str) -> Column:
    return date_from_unix_date((unix_micros(floor_to(moment, DAY)) / DAY).cast("int"))


def timestamp_at_minute(day: Column | str, minute_of_day: Column) -> Column:
    """Return the timestamp `minute_of_day` minutes after midnight UTC on `day`."""
    midnight_micros = unix_date(day).cast("bigint") * DAY
    return timestamp_micros(midnight_micros + minute_of_day.cast("bigint") * MINUTE)


def hour_of_day(moment: Column | str) -> Column:
    """Return the fractional hours since midnight UTC."""
    return pmod(unix_micros(moment), lit(DAY)) / HOUR
