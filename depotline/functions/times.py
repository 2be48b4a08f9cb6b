"""Time expressions: parsing API texts, truncation, calendar parts, windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a type-2 version.
OPEN_END = "2099-12-31 00:00:00"
# Cursor value before the first load of a time-based workflow.
FIRST_CURSOR_TIME = "2022-01-01 00:00:00"

# Text of a time as the courier service writes it: seconds, optional fraction.
API_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Text of a time as the bonus system writes it: whole seconds.
SECONDS_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def parse_api_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.f{1,6}]' to a timestamp, fraction kept; else null."""
    return F.when(text.rlike(API_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_seconds_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' to a timestamp; any other text gives null."""
    return F.when(text.rlike(SECONDS_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def api_time_unreadable(text: Column) -> Column:
    """True for a non-null text that does not read as an API time."""
    return text.isNotNull() & parse_api_time(text).isNull()


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a second (never rounds up). Needs a UTC session."""
    return F.date_trunc("second", ts).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def time_of_day(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm:ss")


def micros_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.ffffff', always six digits."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end``; negative if end is earlier."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(60_000_000.0)


def monthly(first: str, last: str) -> list[dt.datetime]:
    """Midnight of the day of ``first`` in every month up to ``last``."""
    day, end, out = dt.date.fromisoformat(first), dt.date.fromisoformat(last), []
    while day <= end:
        out.append(dt.datetime(day.year, day.month, day.day))
        day = dt.date(day.year + day.month // 12, day.month % 12 + 1, day.day)
    return out
