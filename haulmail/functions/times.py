"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def utc_day_start(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return lit(datetime.combine(day, time.min, UTC))


def in_date_range(instant: Column, start: date, end: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range. Supports predicate pushdown."""
    return (instant >= utc_day_start(start)) & (
        instant < utc_day_start(end + timedelta(days=1))
    )


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(instant) / HOUR_SECONDS)


def utc_hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(instant) * HOUR_SECONDS)


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(epoch_hour(instant), lit(24)).cast("int")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / DAY_SECONDS).cast("int"))


def utc_weekday(instant: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(instant)) + 1


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / 1_000_000)


def add_hours(instant: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(instant) + hours * HOUR_SECONDS * 1_000_000)


def next_month_start(day: date) -> date:
    """Return the first day of the month following `day`."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month, from the month of `start` through the month of `end`."""
    months = []
    month = start.replace(day=1)
    while month <= end:
        months.append(month)
        month = next_month_start(month)
    return months
