"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit(to_micros(aware_dt - EPOCH)))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def min_time_subquery(df: DataFrame, timestamp: Column | str) -> Column:
    """Return the minimum `timestamp` as a scalar subquery, for file skipping on another table."""
    return df.agg(F.min(timestamp)).scalar()


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned `interval`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, to_micros(interval)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    days = unix_seconds(period_start(timestamp, DAY)) / DAY.total_seconds()
    return date_from_unix_date(days.cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return (pmod(unix_micros(timestamp), to_micros(DAY)) / to_micros(HOUR)).cast("int")
