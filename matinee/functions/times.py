"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    hour,
    lit,
    minute,
    pmod,
    second,
    trunc,
    unix_date,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def epoch_seconds(utc_time: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to whole seconds since the Unix epoch."""
    days = unix_date(utc_time.cast("date")).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + hour(utc_time) * SECONDS_PER_HOUR
        + minute(utc_time) * SECONDS_PER_MINUTE
        + second(utc_time)
    )


def interval_start(seconds: Column, interval_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``interval_seconds``."""
    return seconds - pmod(seconds, lit(interval_seconds))


def month_start(seconds: Column) -> Column:
    """Truncate epoch ``seconds`` to the first day of the UTC month."""
    return trunc(
        date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int")), "month"
    )


def format_month(date: Column) -> Column:
    """Format a date as year and month, such as ``2019-03``."""
    return date_format(date, "yyyy-MM")
