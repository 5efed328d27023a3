"""Basic helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, concat_ws, explode, lit, when

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def verbatim(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(or_, conditions, lit(False))


def concat_flag_names(flags: Mapping[str, Column], separator: str = ",") -> Column:
    """Concatenate the names of true flags in order, or return an empty string if none is true."""
    return concat_ws(separator, *[when(flag, name) for name, flag in flags.items()])


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its value.

    Predicate pushdown inlines an ordinary projection into each filter, which would parse the same
    text repeatedly. A generator blocks that pushdown. Use at most once per ``select``.
    """
    return explode(array(expression))
