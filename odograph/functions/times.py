"""ISO-8601 timestamp parsing, and date and time expressions in UTC and solar time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for malformed or invalid values."""
    with_offset = when(text.rlike(rf"{_DATE_TIME}{_ZONE}\z"), text)
    return with_offset.when(
        text.rlike(rf"{_DATE_TIME}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return (
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday in UTC, where Monday is 1 and Sunday is 7."""
    return weekday(utc_date(timestamp)) + 1


def solar_time_of_day(timestamp: str, lon: str) -> Column:
    """Return hours since midnight in mean solar time, a proxy for local time since points have no time zone."""
    return pmod(_solar_hours(timestamp, lon), lit(24))


def solar_day_number(timestamp: str, lon: str, starting_at: float = 0) -> Column:
    """Return the local solar day number since the epoch, with days beginning at hour ``starting_at``."""
    return floor((_solar_hours(timestamp, lon) - starting_at) / 24)


def _solar_hours(timestamp: str, lon: str) -> Column:
    return expr(f"unix_seconds({timestamp}) / {SECONDS_PER_HOUR} + double({lon}) / 15")
