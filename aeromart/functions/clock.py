"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``timestamp_diff`` and ``unix_micros`` convert through the session time
zone, which shifts values around daylight-saving transitions. Interval arithmetic avoids this.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def elapsed_units(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, discarding the remainder."""
    return F.call_function("div", end - start, F.lit(unit))


def interpolate_timestamp(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate between ``start`` and ``end`` by ``fraction``."""
    return start + (end - start) * fraction


def truncate_to_day(timestamp: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return truncate_to_day(timestamp) + F.lit(HOUR) * F.hour(timestamp)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def month_index(day: Column) -> Column:
    """Return the number of months since year 0, for computing calendar-month differences."""
    return F.year(day) * 12 + F.month(day) - 1


def next_month_start(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)
