"""Parsing, rounding and formatting of doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null so they do not corrupt means and quartiles."""
    return F.when(F.abs(value) < math.inf, value)


def is_decimal(text: Column) -> Column:
    """Return whether `text` is a plain decimal: an optional sign, digits and an optional fractional part."""
    return text.rlike(rf"\A{DECIMAL_PATTERN}\z")


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a double, or null if it fails `is_decimal`. A plain cast would also accept '1d' and 'NaN'."""
    return F.when(is_decimal(text), finite(text.try_cast("double")))


def to_hundredths(value: Column) -> Column:
    """Round to two decimal places in double precision: scale by 100, round half to even and scale back."""
    return F.rint(value * 100) / 100


def four_decimals(value: Column) -> Column:
    """Format `value` as a string rounded to four decimal places.

    The JVM formatter rounds a double's shortest decimal representation, so it treats 0.00015 as a tie even though the
    stored value is slightly smaller. Apparent ties are therefore broken by the sign of the rounding error from
    scaling, which is computed exactly by scaling the high and low bits of the value separately.
    """
    scale = 10_000
    scaled = value * scale
    high_bits = value.cast("float").cast("double")
    rounding_error = (high_bits * scale - scaled) + (value - high_bits) * scale
    tie_breaker = F.when(
        F.abs(scaled % 1) == 0.5, F.signum(rounding_error) / 4
    ).otherwise(0.0)
    return F.format_string("%.4f", F.rint(scaled + tie_breaker) / scale)
