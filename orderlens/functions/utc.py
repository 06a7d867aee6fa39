"""Calendar fields of timestamps, always in UTC.

Spark's ``year``/``month``/``to_date`` follow the session time zone. Reports here
are defined in UTC whatever the session says, so the helpers below work on the
microseconds since the epoch, which do not depend on the zone. All of them are
plain built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01T00:00:00Z."""
    return F.unix_micros(_col(ts))


def _floor_div(value: Column, unit: int) -> Column:
    # Exact integer floor division, correct for instants before 1970 too.
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(_floor_div(micros(ts), MICROS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the calendar month, in UTC, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    return (F.pmod(micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """1 = Sunday through 7 = Saturday, in UTC."""
    return F.dayofweek(utc_date(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in seconds, with microsecond precision."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def year_start(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=timezone.utc)


def in_utc_year(ts: Column | str, year: int) -> Column:
    """``ts`` falls in the calendar year, in UTC.

    Written as a half-open range of instants rather than ``year(ts) = y`` so that
    both bounds reach the Parquet, CSV and JSON scans as pushed filters.
    """
    c = _col(ts)
    return (c >= F.lit(year_start(year))) & (c < F.lit(year_start(year + 1)))
