"""Column selection, unions and set comparisons."""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, explode, greatest, least, lit, sequence
from pyspark.sql.types import DataType, StructType

from siftmill.functions.base import verbatim

Selector = Callable[[StructType], Iterable[str]]

_RANGE_STRIDE = 10_000


def _name_selector(predicate: Callable[[str], object]) -> Selector:
    return lambda schema: filter(predicate, schema.names)


def columns_named(*names: str) -> Selector:
    """Select columns by exact name."""
    return _name_selector(lambda name: name in names)


def columns_containing(substring: str) -> Selector:
    """Select columns whose name contains ``substring``."""
    return _name_selector(lambda name: substring in name)


def columns_matching(pattern: str) -> Selector:
    """Select columns whose name contains a match for the regex ``pattern``."""
    return _name_selector(re.compile(pattern).search)


def columns_ending_with(suffix: str) -> Selector:
    """Select columns whose name ends with ``suffix``."""
    return _name_selector(lambda name: name.endswith(suffix))


def columns_at(position: int | slice) -> Selector:
    """Select columns by zero-based index or slice."""
    if isinstance(position, slice):
        return lambda schema: schema.names[position]
    return lambda schema: [schema.names[position]]


def columns_of_type(*data_types: type[DataType]) -> Selector:
    """Select columns by data type, including base types such as ``IntegralType``."""
    return lambda schema: [
        field.name for field in schema if isinstance(field.dataType, data_types)
    ]


def _resolve_selectors(df: DataFrame, selectors: Sequence[Selector]) -> list[str]:
    selected_cols = {name for selector in selectors for name in selector(df.schema)}
    return [name for name in df.columns if name in selected_cols]


def select_columns(df: DataFrame, *selectors: Selector) -> DataFrame:
    """Keep the columns matched by any selector, preserving their original order."""
    return df.select(*map(verbatim, _resolve_selectors(df, selectors)))


def drop_columns(df: DataFrame, *selectors: Selector) -> DataFrame:
    """Drop the columns matched by any selector."""
    return df.drop(*_resolve_selectors(df, selectors))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def flag_set_membership(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of both DataFrames with ``in_left`` and ``in_right`` flags.

    Filtering the result gives the union, intersection or either difference from a single shuffle.
    """
    flagged_dfs = [
        left.withColumn("_left", lit(True)),
        right.withColumn("_left", lit(False)),
    ]
    return (
        union_by_name(flagged_dfs)
        .groupBy(*left.columns)
        .agg(
            bool_or("_left").alias("in_left"), bool_or(~col("_left")).alias("in_right")
        )
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end``, inclusive.

    Rows with an empty range are dropped. Long ranges are split into chunks exploded in parallel.
    """
    start = start.cast("bigint")
    end = end.cast("bigint")
    chunk_starts = explode(sequence(start, greatest(start, end), lit(_RANGE_STRIDE)))
    chunks = df.filter(start <= end).withColumn("_start", chunk_starts)
    chunk_values = sequence("_start", least(end, col("_start") + (_RANGE_STRIDE - 1)))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = chunks.repartition(num_partitions, *chunks.columns)
    return partitioned_df.withColumn(output_col, explode(chunk_values)).drop("_start")
