"""Day, hour and duration expressions, defined in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """Calendar date of an instant (the session runs in UTC)."""
    return F.to_date(col(ts))


def utc_hour(ts) -> Column:
    """Hour of day 0..23 of an instant, as a bigint."""
    return F.hour(col(ts)).cast("bigint")


def whole_minutes(start, end) -> Column:
    """Whole minutes from start to end, truncated toward zero; NULL if either is NULL."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def seconds_between(start, end) -> Column:
    """end minus start in seconds, with microsecond fractions."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_SECOND))


def iso_weekday(day) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(col(day)) + 1).cast("bigint")


def week_monday(ts) -> Column:
    """Monday of the ISO week that holds the instant or date."""
    return F.to_date(F.date_trunc("week", col(ts)))


def instant(value: dt.datetime) -> Column:
    """A fixed point in time; a value without a zone is UTC, whatever zone the machine is in."""
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
