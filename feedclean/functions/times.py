"""UTC date, hour and time bucket helpers, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, DAY_SECONDS).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(instant, HOUR_SECONDS) * HOUR_SECONDS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Add seconds to a timestamp, unaffected by daylight saving time transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def within_days(instant: Column, first_day: date, last_day: date) -> Column:
    """Build a timestamp filter for an inclusive UTC date range that allows predicate pushdown."""
    start = datetime.combine(first_day, time(), UTC)
    end = datetime.combine(last_day + timedelta(days=1), time(), UTC)
    return (instant >= start) & (instant < end)


def date_partition_columns(day: Column) -> dict[str, Column]:
    """Return the zero-padded year, month and day partition columns for a date."""
    parts = {"year": (F.year, 4), "month": (F.month, 2), "day": (F.dayofmonth, 2)}
    return {
        name: F.lpad(extract(day).cast("string"), width, "0")
        for name, (extract, width) in parts.items()
    }


def previous_day(run_date: Column | str) -> Column:
    """Return the day before ``run_date``, which is the archive day that the run processes."""
    return F.date_sub(run_date, 1)


def resolve_processing_date(run_date: date | None = None) -> date:
    """Return the day before ``run_date``. The run date defaults to today in UTC."""
    return (run_date or datetime.now(UTC).date()) - timedelta(days=1)


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return all dates from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
