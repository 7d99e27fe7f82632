"""UTC date and timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def truncate_to_second(timestamp: Column) -> Column:
    return timestamp_seconds(unix_seconds(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6


def parse_day(text: Column) -> Column:
    """Parse ``text`` as a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
