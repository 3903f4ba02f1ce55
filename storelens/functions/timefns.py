"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_wall_time(ts: Column | str, tz: str) -> Column:
    """The wall-clock time of an instant in zone ``tz``, as ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_day(ts: Column | str, tz: str) -> Column:
    """The calendar day of an instant in zone ``tz``."""
    return F.to_date(local_wall_time(ts, tz))


def local_month(ts: Column | str, tz: str) -> Column:
    """First day of the calendar month of an instant in zone ``tz``."""
    return F.trunc(local_day(ts, tz), "month")


def instant_of(wall: Column, tz: str) -> Column:
    """The instant of a wall-clock time (a ``timestamp_ntz``) in zone ``tz``."""
    return from_utc_wall_time(F.convert_timezone(F.lit(tz), F.lit("UTC"), wall))


def month_number(day: Column | str) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant (floor)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_timestamp(ts)


def utc_wall_time(ts: Column | str) -> Column:
    """The wall-clock time of an instant in UTC, as ``timestamp_ntz``."""
    return local_wall_time(ts, "UTC")


def from_utc_wall_time(wall: Column) -> Column:
    """The instant whose UTC wall-clock time is ``wall`` (a ``timestamp_ntz``)."""
    seconds = F.unix_date(F.to_date(wall)).cast("long") * F.lit(86_400) + F.hour(wall) * 3_600 + F.minute(wall) * 60
    fraction = (F.extract(F.lit("SECOND"), wall) * 1_000_000).cast("long")
    return F.timestamp_micros(seconds.cast("long") * 1_000_000 + fraction)
