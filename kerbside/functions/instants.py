"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000

# Epoch-second bounds for years 1 to 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The first pattern is the common format, which Spark casts directly; the second matches all
# supported formats.
_SIMPLE_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(?<year>[0-9]{4})-?(?<month>[0-9]{2})-?(?<day>[0-9]{2})"
    r"(?:[T ](?<hour>[0-9]{2})(?::?(?<minute>[0-9]{2})"
    r"(?::?(?<second>[0-9]{2})(?:[.,](?<fraction>[0-9]++))?)?)?"
    r"(?<offset>Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)


def is_iso_date(text: Column) -> Column:
    """Check whether a string is a valid date in strict ``YYYY-MM-DD`` format."""
    return text.rlike(_ISO_DATE_PATTERN) & text.try_cast("date").isNotNull()


def format_iso_date(text: Column) -> Column:
    """Reformat ``YYYYMMDD`` as ``YYYY-MM-DD`` without validation. Empty strings become null."""
    parts = (text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text != "", concat_ws("-", *parts))


def parse_compact_date(number: Column) -> Column:
    """Parse an eight-digit ``YYYYMMDD`` number into a date, or null if invalid."""
    has_eight_digits = number.between(10_000_000, 99_999_999)
    return when(
        has_eight_digits, format_iso_date(number.cast("string")).try_cast("date")
    )


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds are null or within years 1 to 9999."""
    return seconds.isNull() | seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Feeds send 0 for an unknown time, so 0 becomes null."""
    return when(is_valid_epoch(seconds) & (seconds != 0), timestamp_seconds(seconds))


def _reformat_iso(text: Column, template: str) -> Column:
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        regexp_replace(text, _ISO_TIMESTAMP_PATTERN, template),
    )


def has_offset(text: Column) -> Column:
    """Check whether an ISO 8601 string ends in ``Z`` or a UTC offset; null for non-ISO input."""
    return _reformat_iso(text, "${offset}") != ""


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    reformatted = _reformat_iso(
        text, "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}${offset}"
    )
    zero_filled = regexp_replace(reformatted, r"(?<=[T:.])(?![0-9])", "00")
    normalized = concat(zero_filled, when(has_offset(text), "").otherwise("Z"))
    return (
        when(text.rlike(_SIMPLE_ISO_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def extract_local_date(text: Column) -> Column:
    """Extract the sender's local date from a valid ISO 8601 string, without converting to UTC."""
    return format_iso_date(replace(text, lit("-"))).try_cast("date")


def micros_to_timestamp_ntz(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a ``TIMESTAMP_NTZ``."""
    return timestamp_add(
        "MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def to_local_timestamp(timestamp: Column, zone: str) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, accounting for daylight saving."""
    return micros_to_timestamp_ntz(unix_micros(from_utc_timestamp(timestamp, zone)))


def to_local_seconds(timestamp: Column, zone: str) -> Column:
    """Return the wall-clock time in ``zone`` as whole seconds since 1970-01-01 00:00."""
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def format_local_iso(timestamp: Column, zone: str) -> Column:
    """Format a timestamp as an ISO 8601 string in ``zone``, including the UTC offset."""
    offset_seconds = to_local_seconds(timestamp, zone) - unix_seconds(timestamp)
    hours = floor(F.abs(offset_seconds) / 3600)
    minutes = floor(F.abs(offset_seconds) / 60) % 60
    offset = format_string(
        "%s%02d:%02d", when(offset_seconds < 0, "-").otherwise("+"), hours, minutes
    )
    return concat(
        translate(to_local_timestamp(timestamp, zone).cast("string"), " ", "T"), offset
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two timestamps, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
