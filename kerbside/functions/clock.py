"""Timetable clock times, which are relative to service-day midnight and may exceed 24:00:00."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    substring_index,
    try_add,
    try_multiply,
    unix_date,
    when,
)

from kerbside.functions.instants import (
    MICROS_PER_SECOND,
    to_local_seconds,
    micros_to_timestamp_ntz,
)

_CLOCK_TIME_PATTERN = r"\A[0-9]++:[0-9]{2}:[0-9]{2}\z"


class DayPart(NamedTuple):
    """A labelled, inclusive range of hours."""

    key: str
    label: str
    first_hour: int
    last_hour: int


# Time-of-day buckets. Ranges overlap, and the first match takes precedence.
DAY_PARTS = (
    DayPart("am_peak", "AM Peak (7-9h)", 7, 9),
    DayPart("mid_day", "Mid Day (10-15h)", 10, 15),
    DayPart("pm_peak", "PM Peak (16-18h)", 16, 18),
    DayPart("off_peak", "Off Peak", 0, 23),
)


def _extract_hours(text: Column) -> Column:
    return substring_index(text, ":", 1).try_cast("bigint")


def parse_clock_seconds(text: Column) -> Column:
    """Parse ``H:MM:SS`` into seconds since midnight; null on malformed input or overflow."""
    seconds_past_hour = text.substr(-5, 2).try_cast("int") * 60 + text.substr(
        -2, 2
    ).try_cast("int")
    seconds = try_add(try_multiply(_extract_hours(text), lit(3600)), seconds_past_hour)
    return when(text.rlike(_CLOCK_TIME_PATTERN), seconds)


def parse_clock_hour(text: Column, seconds: Column | None = None) -> Column:
    """Return the hour of a valid clock time modulo 24, e.g. 1 for 25:10:00.

    Pass a precomputed ``parse_clock_seconds`` result as ``seconds`` to avoid revalidating the text.
    """
    seconds = parse_clock_seconds(text) if seconds is None else seconds
    return when(seconds.isNotNull(), _extract_hours(text) % 24)


def time_bucket(hour: Column, parts: tuple[DayPart, ...] = DAY_PARTS) -> Column:
    """Return the time-of-day bucket label for an hour, or null if the hour is null."""
    return coalesce(
        *(when(hour.between(p.first_hour, p.last_hour), p.label) for p in parts)
    )


def _scheduled_seconds(service_date: Column, seconds: Column) -> Column:
    return try_add(unix_date(service_date).cast("bigint") * 86400, seconds)


def scheduled_datetime(service_date: Column, seconds: Column) -> Column:
    """Return midnight of the service date plus ``seconds`` as a ``TIMESTAMP_NTZ``."""
    micros = try_multiply(
        _scheduled_seconds(service_date, seconds), lit(MICROS_PER_SECOND)
    )
    return micros_to_timestamp_ntz(micros)


def _floor_minutes(seconds: Column) -> Column:
    return call_function("div", seconds - pmod(seconds, 60), lit(60))


def delay_minutes(
    arrival: Column, service_date: Column, seconds: Column, zone: str
) -> Column:
    """Return the arrival delay in minutes, after truncating both local times to the minute.

    For a scheduled time of 08:00:30, 08:01:10 is one minute late and 07:59:50 is one minute early.
    """
    scheduled = _scheduled_seconds(service_date, seconds)
    return _floor_minutes(to_local_seconds(arrival, zone)) - _floor_minutes(scheduled)
