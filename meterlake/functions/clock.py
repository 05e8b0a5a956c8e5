"""Arithmetic on wall-clock timestamps (TIMESTAMP_NTZ).

Meters report local time without a time zone. Spark's date_format, date_trunc and unix_timestamp
convert these values using the session time zone, which shifts timestamps in a daylight-saving gap.
These functions use only intervals and calendar fields, so results are the same in every session.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    pmod,
    to_date,
    weekday,
    year,
)

from meterlake.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MINUTES_PER_DAY = 24 * 60
HOURS_PER_WEEK = 7 * 24

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def minute_key(timestamp: ColumnOrName) -> Column:
    """Return the calendar dimension key as a yyyyMMddHHmm number, or null for null input."""
    date_key = (
        year(timestamp).cast("long") * 10_000
        + month(timestamp) * 100
        + dayofmonth(timestamp)
    )
    return date_key * 10_000 + hour(timestamp) * 100 + minute(timestamp)


def minute_key_fields(key: ColumnOrName) -> dict[str, Column]:
    """Extract the year, month, dayofmonth, hour and minute from a minute key."""
    fields, remaining_digits = {}, as_column(key)
    for name in ("minute", "hour", "dayofmonth", "month"):
        fields[name], remaining_digits = pmod(remaining_digits, lit(100)).cast(
            "int"
        ), floor(remaining_digits / 100)
    return {"year": remaining_digits.cast("int"), **dict(reversed(fields.items()))}


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock duration from start to end in microseconds."""
    return call_function("div", as_column(end) - as_column(start), expr(_MICROSECOND))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock duration from start to end in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to wall-clock microseconds since the epoch, for sorting and bucketing."""
    return micros_between(expr(_EPOCH), timestamp)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp. This is the inverse of to_micros."""
    return expr(_EPOCH) + as_column(micros) * expr(_MICROSECOND)


def start_of_day(day: ColumnOrName) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return to_date(day).cast("timestamp_ntz")


def add_minutes(timestamp: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Add wall-clock minutes to a timestamp."""
    return as_column(timestamp) + as_column(minutes) * expr("INTERVAL '1' MINUTE")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return add_minutes(start_of_day(timestamp), hour(timestamp) * 60)


def hour_of_week(timestamp: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return weekday(timestamp) * 24 + hour(timestamp)
