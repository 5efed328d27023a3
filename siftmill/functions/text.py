"""Column expressions for matching, formatting and recoding strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lpad, when

from siftmill.functions.base import ColumnLike, as_column

NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"


def full_match(text: ColumnLike, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_filled(text: ColumnLike) -> Column:
    """Check whether ``text`` contains anything other than Unicode whitespace; false for null."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(NON_WHITESPACE_PATTERN)


def format_two_digits(number: ColumnLike) -> Column:
    """Zero-pad a number below 100 to two digits (``00`` to ``99``)."""
    return lpad(as_column(number).cast("string"), 2, "0")


def recode(value: ColumnLike, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches (not substrings), leaving other values unchanged."""
    value = as_column(value)
    return coalesce(
        *[when(value == old, new) for old, new in replacements.items()], value
    )
