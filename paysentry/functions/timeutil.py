"""UTC time arithmetic that does not depend on the session time zone.

Truncation uses whole microseconds since the epoch, so a minute, hour or day
is always a UTC one, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


def floor_div(value: Column, unit: int) -> Column:
    """Integer division of a long column rounding towards minus infinity."""
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_floor(ts: Column, unit_micros: int) -> Column:
    """Truncate a timestamp to a whole UTC unit (minute, hour, ...)."""
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def utc_minute(ts: Column) -> Column:
    return utc_floor(ts, MICROS_PER_MINUTE)


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    m = micros(ts)
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def diff_ms(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds as a double, microsecond precision."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(1000.0)


def as_timestamp(value) -> Column:
    """A literal instant: ``None`` means the current time, text is read as UTC."""
    import datetime as _dt

    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        us = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
        return F.timestamp_micros(F.lit(us))
    text = str(value).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    parsed = _dt.datetime.fromisoformat(text)
    return as_timestamp(parsed)
