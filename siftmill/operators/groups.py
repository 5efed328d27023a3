"""Group statistics, returned per group or joined onto each row.

Statistics are aggregated and then joined back, because a window over the group would shuffle
all of a hot key's rows to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, shiftright, struct, when

from siftmill.functions.base import ColumnLike, as_column, null_as_false
from siftmill.functions.numbers import stable_sum
from siftmill.operators.joins import lookup_join
from siftmill.operators.ordering import cumulative_value_counts


def first_known(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Aggregate function: return the first non-null value in the given order."""
    return min_by(value, when(as_column(value).isNotNull(), as_column(order_by)))


def last_known(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Aggregate function: return the last non-null value in the given order."""
    return max_by(value, when(as_column(value).isNotNull(), as_column(order_by)))


def top_label(label: ColumnLike, score: ColumnLike) -> Column:
    """Aggregate function: return the top-scoring non-null label, breaking ties by lowest label."""
    label, score = as_column(label), as_column(score)
    sort_key = struct(-score, label.alias("label"))
    return F.min(when(label.isNotNull() & score.isNotNull(), sort_key))["label"]


def exact_mean_and_median(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute the ``mean`` and exact ``median`` of each group that has a non-null value.

    For an even count, the median is the mean of the two middle values. Unlike Spark's built-in
    ``median``, this does not hold all of a group's distinct values in one task's memory.
    """
    numeric_value = col(value).cast("double")

    def value_at(index: Column) -> Column:
        offset = index - col("rows_before")
        return F.max(when((offset >= 0) & (offset < col("rows")), numeric_value))

    group_size = col("group_rows")
    median = (
        value_at(shiftright(group_size - 1, 1)) + value_at(shiftright(group_size, 1))
    ) / 2
    mean = stable_sum(numeric_value * col("rows")) / F.sum("rows")
    return (
        cumulative_value_counts(df, value, by)
        .groupBy(*by)
        .agg(mean.alias("mean"), median.alias("median"))
    )


def with_group_stats(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join aliased aggregates onto every row of their group. Rows with a null key get nulls."""
    return lookup_join(df, df.groupBy(*by).agg(*aggregates), by)


def filter_groups(
    df: DataFrame, by: Sequence[str], *aggregates: Column, having: Column
) -> DataFrame:
    """Keep the rows of groups whose aliased aggregates satisfy ``having``, adding the aggregates."""
    return lookup_join(df, df.groupBy(*by).agg(*aggregates).filter(having), by, "inner")


def with_max_flag(df: DataFrame, value: str, flag_col: str) -> DataFrame:
    """Flag all rows that have the maximum ``value`` with 1, others with 0. Scans ``df`` twice."""
    max_value = df.agg(F.max(value)).scalar()
    return df.withColumn(flag_col, null_as_false(col(value) == max_value).cast("int"))
