"""Helpers for epoch-millisecond timestamps, all independent of the session time zone."""

import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    greatest,
    least,
    lit,
    pmod,
    year,
)

from perplake.functions.columns import ColumnOrName, as_column, switch

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Periods supported by the exchange, with their durations in milliseconds.
PERIOD_WIDTHS = {
    "5m": 5 * MINUTE_MS,
    "15m": 15 * MINUTE_MS,
    "1h": HOUR_MS,
    "4h": 4 * HOUR_MS,
    "1d": DAY_MS,
}
HOURLY = "1h"


def period_width(period: ColumnOrName = "period") -> Column:
    """Return a period's duration in milliseconds; null if the label is unknown."""
    return switch(period, PERIOD_WIDTHS).cast("bigint")


def floor_time(time_ms: ColumnOrName, interval_ms: Column | int = HOUR_MS) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket."""
    time_ms = as_column(time_ms)
    return time_ms - pmod(time_ms, lit(interval_ms))


def count_intervals(duration_ms: Column, interval_ms: Column | int = HOUR_MS) -> Column:
    """Count the whole intervals in a duration using integer division."""
    return call_function("div", duration_ms, lit(interval_ms))


def utc_day(time_ms: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp; null if it is outside the supported date range."""
    return date_from_unix_date(
        count_intervals(floor_time(time_ms, DAY_MS), DAY_MS).try_cast("int")
    )


def utc_year(time_ms: ColumnOrName) -> Column:
    """Return the UTC year of a timestamp, clamped to the range 1 to 9999."""
    min_ms, max_ms = (lit(epoch_ms(day)) for day in ("0001-01-01", "9999-01-01"))
    return year(utc_day(least(greatest(time_ms, min_ms), max_ms)))


def iso_utc(time_ms: int) -> str:
    """A moment in ISO 8601, such as ``2024-03-07T02:00:00.123000+00:00``."""
    timestamp = datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=time_ms)
    return timestamp.isoformat(timespec="microseconds")


def epoch_ms(iso_string: str) -> int:
    """Parse an ISO 8601 date or timestamp to epoch milliseconds; assume UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_string)
    return round(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp() * 1000)


def now_ms() -> int:
    return time.time_ns() // 1_000_000
