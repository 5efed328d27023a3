"""Column expressions for HTTP status codes and URL paths."""

from pyspark.sql import Column
from pyspark.sql.functions import get, split

from siftmill.functions.base import ColumnLike, as_column

FIRST_ERROR_STATUS = 400


def is_error(status: ColumnLike) -> Column:
    """Check whether the status is a client or server error; null for a null status."""
    return as_column(status) >= FIRST_ERROR_STATUS


def path_segment(path: ColumnLike, number: int = 1) -> Column:
    """Return the path segment after the ``number``-th slash, or null if there are fewer slashes."""
    return get(split(path, "/", number + 2), number)
