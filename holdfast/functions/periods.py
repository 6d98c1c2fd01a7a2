"""UTC calendar periods, computed from epoch time to be independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _periods_since_epoch(timestamp: Column, period_seconds: int) -> Column:
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        _periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        _periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")
