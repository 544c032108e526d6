"""UTC time keys that do not depend on the session time zone.

Dates and hours are derived from the instant's epoch microseconds, so a job
gives the same partitions whatever ``spark.sql.session.timeZone`` the caller
runs with.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp; NULL stays NULL."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double (negative when earlier is later)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff / F.lit(float(MICROS_PER_SECOND))


def utc_datetime(value: str | datetime | date) -> datetime:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS]]`` (or take a datetime) as a UTC instant."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = value.strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not a UTC instant: {value!r}")


def instant(value: str | datetime | date) -> Column:
    """A literal ``timestamp`` column for a UTC instant."""
    dt = utc_datetime(value)
    micros = int(dt.timestamp()) * MICROS_PER_SECOND + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


def minute_interval(minutes: int) -> Column:
    """A day-time interval of whole minutes (exact, no calendar arithmetic)."""
    return F.make_dt_interval(mins=F.lit(minutes))


def day_interval(days: int) -> Column:
    """A day-time interval of whole 24-hour days."""
    return F.make_dt_interval(hours=F.lit(days * 24))
