"""Date and time expressions. Parsing is strict and returns null for malformed input."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    hour,
    lit,
    make_dt_interval,
    minute,
    substring_index,
    when,
)

from siftmill.functions.base import ColumnLike, as_column
from siftmill.functions.text import full_match, format_two_digits

# Regexes for yyyy-MM-dd, HH:mm:ss and H:mm. Calendar validity is checked by the cast.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
HOUR_MINUTE_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"


def parse_time(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd``, with optional ``HH:mm:ss`` after ``T`` or a space, as timestamp_ntz.

    A cast alone would accept partial dates such as ``2025``.
    """
    well_formed = full_match(text, f"{DATE_PATTERN}(?:[T ]{TIME_PATTERN})?")
    return when(well_formed, as_column(text).try_cast("timestamp_ntz"))


def parse_date(text: ColumnLike) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(full_match(text, DATE_PATTERN), as_column(text).try_cast("date"))


def clock_minutes(text: ColumnLike) -> Column:
    """Convert ``H:mm`` or ``HH:mm`` to minutes since midnight."""
    hours = substring_index(text, ":", 1).try_cast("int")
    minutes = substring_index(text, ":", -1).try_cast("int")
    return when(full_match(text, HOUR_MINUTE_PATTERN), hours * 60 + minutes)


def format_hour_minute(timestamp: ColumnLike) -> Column:
    """Format the time of day as ``HH:mm``."""
    return concat(
        format_two_digits(hour(timestamp)),
        lit(":"),
        format_two_digits(minute(timestamp)),
    )


def truncate_timestamp(unit: str, timestamp: ColumnLike) -> Column:
    """Truncate a timestamp_ntz to the ``day``, ``hour`` or ``minute``.

    Avoids ``date_trunc``, which uses the session time zone and shifts timestamps in a DST gap.
    """
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    if unit == "day":
        return midnight
    if unit == "hour":
        return midnight + make_dt_interval(hours=hour(timestamp))
    if unit == "minute":
        return midnight + make_dt_interval(
            hours=hour(timestamp), mins=minute(timestamp)
        )
    raise ValueError(f"unit must be day, hour or minute, not {unit!r}")


def date_literal(day: datetime.date | None) -> Column:
    """Return a date literal, or a null date for ``None``."""
    return lit(day and day.isoformat()).cast("date")


def date_array(dates: Sequence[datetime.date]) -> Column:
    """Return an array of date literals."""
    return array(*map(date_literal, dates)).cast("array<date>")


def is_in_dates(day: ColumnLike, dates: Sequence[datetime.date]) -> Column:
    """Check whether ``day`` is in ``dates``. As a filter, this allows date partition pruning."""
    return as_column(day).isin(*map(date_literal, dates)) if dates else lit(False)
