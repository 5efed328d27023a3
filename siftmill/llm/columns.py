"""Column expressions for text and arrays. All of them run inside the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from siftmill.functions.base import ColumnLike

# In Java regexes, whitespace is the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"

# Rows that match on these two columns are duplicates of one document and get the same results.
DOC_KEY_COLUMNS = ["doc_id", "text_hash"]

_SCAN_BLOCK_SIZE = 32


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text_hash``, nesting the input in ``row`` to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null ``text`` with the empty string."""
    return coalesce(text, lit(""))


def extract_matches(text: ColumnLike, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of ``pattern``, or an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def extract_words(text: ColumnLike) -> Column:
    """Split ``text`` on whitespace, returning an empty array for null."""
    return extract_matches(text, WORD_PATTERN)


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    is_ascii = octet_length(text) == F.length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Fold integers from 0, returning the accumulator before each element and after the last.

    Appending to an array copies it, so only every 32nd prefix is stored that way. The others
    are computed from the prefix at the start of their block.
    """

    def scan(values: Column) -> Column:
        def fold_block(block: Column, length: Column | int, initial: Column) -> Column:
            return aggregate(
                F.slice(values, block * _SCAN_BLOCK_SIZE + 1, length), initial, combine
            )

        def get_prefix(index: Column, prefixes: Column) -> Column:
            block = (index / _SCAN_BLOCK_SIZE).cast("int")
            return fold_block(block, index % _SCAN_BLOCK_SIZE, prefixes[block])

        block_prefixes = aggregate(
            index_range((size(values) / _SCAN_BLOCK_SIZE).cast("int")),
            array(lit(0)),
            lambda acc, block: array_append(
                acc, fold_block(block, _SCAN_BLOCK_SIZE, element_at(acc, -1))
            ),
        )
        return let(
            block_prefixes,
            lambda prefixes: transform(
                index_range(size(values) + 1), lambda i: get_prefix(i, prefixes)
            ),
        )

    return let(numbers, scan)
