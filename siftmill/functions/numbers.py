"""Numeric parsing, division and aggregation with results independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    nullif,
    pmod,
    regexp_replace,
    rint,
    substring_index,
    try_divide,
    when,
)

from siftmill.functions.base import ColumnLike, as_column
from siftmill.functions.text import full_match

PLAIN_DECIMAL_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"

_WIDE_INTEGER_TYPE = "decimal(30,0)"
_FRACTION_SCALE = 2.0**20


def parse_number(text: ColumnLike) -> Column:
    """Parse a plain decimal string as a double. A cast alone would accept ``NaN`` and ``1d``."""
    return when(
        full_match(text, PLAIN_DECIMAL_PATTERN), as_column(text).try_cast("double")
    )


def parse_whole_part(text: ColumnLike) -> Column:
    """Parse the exact integer part of a plain decimal string; return null on bigint overflow."""
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    return when(full_match(text, PLAIN_DECIMAL_PATTERN), integer_part)


def plain_notation(number: ColumnLike) -> Column:
    """Format a double losslessly, avoiding scientific notation for magnitudes in [1e-6, 1e21)."""
    number = as_column(number)
    magnitude = F.abs(number)
    fixed_point = coalesce(
        when(
            (magnitude >= 1e7) & (magnitude < 1e21),
            number.cast("decimal(38,12)").cast("string"),
        ),
        when(
            (magnitude >= 1e-6) & (magnitude < 1e-3),
            number.cast("decimal(38,24)").cast("string"),
        ),
    )
    return coalesce(
        regexp_replace(fixed_point, "(?<=[0-9])0+$", ""), number.cast("string")
    )


def safe_divide(
    numerator: ColumnLike, denominator: ColumnLike, default: float | None = None
) -> Column:
    """Return the unrounded quotient as a double, or ``default`` where it is undefined."""
    quotient = try_divide(as_column(numerator).cast("double"), denominator)
    return quotient if default is None else coalesce(quotient, lit(default))


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, digits: int
) -> Column:
    """Divide an integer by a count with half-even rounding; return null for a zero count.

    Rounding uses the exact remainder, so floating-point error cannot affect ties.
    """
    scale = 10**digits
    scaled = as_column(numerator).cast(_WIDE_INTEGER_TYPE) * scale
    divisor = nullif(as_column(denominator), lit(0)).cast(_WIDE_INTEGER_TYPE)
    # Relative to the even quotient below, an offset of 0.5 rounds down and 1.5 rounds up.
    remainder = pmod(scaled, divisor * 2)
    increment = (
        when(remainder * 2 <= divisor, 0)
        .when(remainder * 2 < divisor * 3, 1)
        .otherwise(2)
    )
    return ((scaled - remainder) / divisor + increment).cast("double") / scale


def total(value: ColumnLike) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def wide_sum(value: ColumnLike) -> Column:
    """Sum an integer column exactly, using decimals to avoid 64-bit overflow."""
    return F.sum(as_column(value).cast("decimal(20,0)"))


def stable_sum(value: ColumnLike) -> Column:
    """Sum a column of doubles so that the result is practically independent of partitioning.

    Each value is split into its nearest integer, a multiple of 2**-20 and a small residual. The
    first two sum without rounding error, so only the residual is sensitive to row order.
    """
    value = as_column(value)
    integer_part = rint(value)
    fraction = nanvl(value - integer_part, lit(0.0))
    rounded_fraction = rint(fraction * _FRACTION_SCALE) / _FRACTION_SCALE
    return F.sum(integer_part) + (
        F.sum(rounded_fraction) + F.sum(fraction - rounded_fraction)
    )
