"""UTC date and time functions that do not depend on the session time zone."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return a timestamp's bucket index, counting buckets of ``bucket_micros`` microseconds from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_start_of_day(date: datetime.date) -> Column:
    """Return midnight UTC on ``date`` as a literal that supports predicate pushdown."""
    return timestamp_micros(
        lit((date - datetime.date(1970, 1, 1)).days * MICROS_PER_DAY)
    )


def is_on_dates(timestamp: str, dates: Sequence[datetime.date]) -> Column:
    """Check whether a timestamp falls on one of the UTC ``dates``. The range filter is pushed down to the scan."""
    if not dates:
        return lit(False)
    end = timestamp_micros(unix_micros(utc_start_of_day(max(dates))) + MICROS_PER_DAY)
    return (
        (col(timestamp) >= utc_start_of_day(min(dates)))
        & (col(timestamp) < end)
        & utc_date(timestamp).isin(*dates)
    )
