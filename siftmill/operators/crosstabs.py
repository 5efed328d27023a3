"""Frequency tables and crosstabs. Rows with a null on either axis are excluded."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    split,
    struct,
    when,
)

from siftmill.functions.base import ColumnLike, as_column
from siftmill.functions.numbers import total
from siftmill.operators.joins import lookup_join
from siftmill.operators.ordering import with_row_numbers
from siftmill.operators.reshape import explode_range
from siftmill.workspace import materialize

TOTAL_LABEL = "All"


def count_listed_names(
    df: DataFrame, list_col: str, name_col: str, count_col: str
) -> DataFrame:
    """Count the occurrences of each name in the comma-separated column ``list_col``."""
    exploded_df = df.select(explode(split(list_col, ",")).alias(name_col))
    return exploded_df.groupBy(name_col).agg(count("*").alias(count_col))


def _cell_conditions(
    pivot_col: str, labels: Mapping[str, str], other: str | None
) -> dict[str, Column]:
    conditions = {name: col(pivot_col) == label for label, name in labels.items()}
    return {**conditions, other: ~col(pivot_col).isin(*labels)} if other else conditions


def pivot_values(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    labels: Mapping[str, str],
    value: ColumnLike,
    agg_func: Callable[[Column], Column],
    other: str | None = None,
) -> DataFrame:
    """Group by ``index_col``, pivot on ``pivot_col`` and aggregate ``value``; empty cells are null.

    ``labels`` maps pivot values to output column names, so the schema is known without a scan.
    All remaining values are aggregated into the column named by ``other``, if given.
    """
    aggregates = [
        agg_func(when(condition, as_column(value))).alias(name)
        for name, condition in _cell_conditions(pivot_col, labels, other).items()
    ]
    return df.dropna(subset=[index_col, pivot_col]).groupBy(index_col).agg(*aggregates)


def pivot_counts(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    labels: Mapping[str, str],
    other: str | None = None,
) -> DataFrame:
    """Pivot like ``pivot_values``, but count rows; empty cells are 0."""
    return pivot_values(df, index_col, pivot_col, labels, lit(1), count, other)


def with_margins(counts_df: DataFrame, index_col: str) -> DataFrame:
    """Add a ``total`` column and a total row flagged by ``is_total``, even for empty input."""
    count_cols = [name for name in counts_df.columns if name != index_col]
    detail_key = struct(
        col(index_col).cast("string").alias(index_col), lit(False).alias("is_total")
    )
    total_key = struct(lit(TOTAL_LABEL).alias(index_col), lit(True).alias("is_total"))
    empty_total_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        inline(array(total_key))
    )
    return (
        counts_df.select(inline(array(detail_key, total_key)), *count_cols)
        .unionByName(empty_total_df, allowMissingColumns=True)
        .groupBy(index_col, "is_total")
        .agg(*[total(name).alias(name) for name in count_cols])
        .withColumn("total", sum(col(name) for name in count_cols))
    )


def crosstab_proportions(
    df: DataFrame, index_col: str, pivot_col: str, count_col: str
) -> DataFrame:
    """Return each crosstab cell's count and its share of the row, column and grand totals.

    Empty cells are included with 0. Both axes can have high cardinality: the columns are numbered,
    and each row is exploded over those numbers across the cluster.
    """
    counts_df = materialize(
        df.dropna(subset=[index_col, pivot_col])
        .groupBy(index_col, pivot_col)
        .agg(count("*").alias(count_col))
    )
    num_columns, grand_total = counts_df.agg(
        count_distinct(pivot_col), total(count_col)
    ).first()
    row_totals_df = counts_df.groupBy(index_col).agg(
        F.sum(count_col).alias("_row_total")
    )
    column_totals_df = counts_df.groupBy(pivot_col).agg(
        F.sum(count_col).alias("_column_total")
    )
    grid_df = lookup_join(
        explode_range(row_totals_df, lit(1), lit(num_columns), "_column_no"),
        with_row_numbers(column_totals_df, [pivot_col], "_column_no"),
        ["_column_no"],
        "inner",
    )
    cell_count = coalesce(count_col, lit(0))
    return grid_df.join(counts_df, [index_col, pivot_col], "left").select(
        index_col,
        pivot_col,
        cell_count.alias(count_col),
        (cell_count / col("_row_total")).alias("row_share"),
        (cell_count / col("_column_total")).alias("column_share"),
        (cell_count / grand_total).alias("total_share"),
    )
