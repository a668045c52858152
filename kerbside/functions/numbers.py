"""Numeric parsing, and deterministic rounding that is independent of row order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error, when

# Stricter than Spark's casts, which also accept "NaN", "1d", hexadecimal and control characters.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
FIXED_POINT_SCALE = 10**9
# Doubles of this magnitude or more have no fractional part and overflow the fixed-point type.
FIXED_POINT_LIMIT = 1e18


def is_integer(text: Column) -> Column:
    """Check for a signed 64-bit integer in ASCII digits, ignoring surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_double(text: Column) -> Column:
    """Check for a finite decimal number with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_PATTERN) & (F.abs(text.try_cast("double")) < math.inf)


def parse_integer(text: Column) -> Column:
    """Parse a string into a ``bigint``, or null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_fixed_point(value: Column) -> Column:
    """Round a double to nine decimal places and scale it to an integer for exact summation.

    Raises an error if the absolute value is at least ``FIXED_POINT_LIMIT``.
    """
    overflow = raise_error(
        concat(lit("too large to sum exactly: "), value.cast("string"))
    )
    scaled = (value.try_cast("decimal(27,9)") * FIXED_POINT_SCALE).cast("decimal(27,0)")
    return when(F.abs(value) >= FIXED_POINT_LIMIT, overflow).otherwise(scaled)


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and round to the nearest integer, with ties away from zero.

    The denominator must be positive. Dividing first would round twice, because Spark limits the
    decimal quotient to six places.
    """
    dividend = numerator.cast(INTEGER_DECIMAL_TYPE)
    divisor = denominator.cast(INTEGER_DECIMAL_TYPE)
    remainder = dividend % divisor
    adjustment = (
        when(F.abs(remainder) * 2 < divisor, 0).when(remainder > 0, 1).otherwise(-1)
    )
    return ((dividend - remainder) / divisor).cast(INTEGER_DECIMAL_TYPE) + adjustment


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """Round the exact ratio of two integers to two decimal places and return it as a double."""
    return (
        divide_half_up(numerator.cast(INTEGER_DECIMAL_TYPE) * 100, denominator) / 100
    ).cast("double")
