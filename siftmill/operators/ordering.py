"""Global row numbers, ranks and cumulative counts without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
)

from siftmill.functions.base import ColumnLike
from siftmill.operators.joins import lookup_join
from siftmill.session import get_int_setting
from siftmill.workspace import materialize, materialize_with_metrics

# Above 2**BLOCK_BITS distinct values, a group is sorted across multiple tasks.
BLOCK_BITS_SETTING = "spark.siftmill.blockBits"
DEFAULT_BLOCK_BITS = 17


def with_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = struct(
        spark_partition_id().alias("run"), monotonically_increasing_id().alias("row")
    )
    return positions_to_row_numbers(
        sorted_df.withColumn(output_col, position), output_col
    )


def positions_to_row_numbers(df: DataFrame, position_col: str) -> DataFrame:
    """Replace the positions in ``position_col`` with consecutive row numbers starting at 1.

    A position is a struct of ``run``, a sortable partition or file split ID, and ``row``, which
    increments by one within the run. Only one offset per run is sorted in a single task.
    The rows are checkpointed first so that task retries cannot move them between runs.
    """
    materialized_df = materialize(
        df.withColumns(
            {"_run": df[position_col]["run"], position_col: df[position_col]["row"]}
        )
    )
    run_stats = materialized_df.groupBy("_run").agg(
        count("*").alias("rows"), F.min(position_col).alias("first_row")
    )
    offset = _rows_before([], "_run") - col("first_row") + 1
    joined_df = lookup_join(
        materialized_df,
        run_stats.select("_run", offset.alias("_shift")),
        ["_run"],
        "inner",
    )
    return joined_df.withColumn(position_col, col(position_col) + col("_shift")).select(
        *df.columns
    )


def cumulative_value_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative counts for each group and distinct non-null value of ``value_col``.

    ``rows`` is the value's count, ``rows_before`` the count of smaller values in the group, and
    ``group_rows`` the group total. These give ranks, exact quantiles and trimmed statistics.

    Pre-aggregating reduces a skewed group to its distinct values. If there are still too many for
    one task, they are range-partitioned, and only the partition totals are sorted per group.
    """
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*by, value_col)
        .agg(count("*").alias("rows"))
    )
    counts, metrics = materialize_with_metrics(counts, size=count("*"))
    if metrics["size"] <= 2 ** _get_block_bits(df):
        return _with_cumulative_counts(counts, by, value_col)
    partitioned_df = counts.repartitionByRange(*by, value_col).withColumn(
        "_range", spark_partition_id()
    )
    materialized_df = materialize(partitioned_df)
    range_keys = [*by, "_range"]
    range_totals = materialized_df.groupBy(*range_keys).agg(F.sum("rows").alias("rows"))
    return (
        lookup_join(
            materialized_df,
            _with_cumulative_counts(range_totals, by, "_range").drop("rows"),
            range_keys,
            "inner",
            True,
        )
        .withColumn(
            "rows_before", col("rows_before") + _rows_before(range_keys, value_col)
        )
        .drop("_range")
    )


def _get_block_bits(df: DataFrame) -> int:
    return get_int_setting(df.sparkSession, BLOCK_BITS_SETTING, DEFAULT_BLOCK_BITS)


def _with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    group_rows = F.sum("rows").over(Window.partitionBy(*by))
    return counts.withColumns(
        {"rows_before": _rows_before(by, value_col), "group_rows": group_rows}
    )


def _rows_before(by: Sequence[str], order_by: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("rows").over(cumulative_window) - col("rows")


def with_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Rank rows by ``score_col`` descending, nulls last. Ties share a rank and leave gaps."""
    df, metrics = materialize_with_metrics(df, rows=count("*"), scored=count(score_col))
    if metrics["rows"] <= 2 ** _get_block_bits(df):
        global_window = Window.orderBy(desc_nulls_last(score_col))
        return df.withColumn(output_col, rank().over(global_window).cast("bigint"))
    higher_score_count = col("group_rows") - col("rows_before") - col("rows")
    ranks = cumulative_value_counts(df, score_col).select(
        score_col, (higher_score_count + 1).alias(output_col)
    )
    null_rank = lit(metrics["scored"] + 1)
    return lookup_join(df, ranks, [score_col]).withColumn(
        output_col, coalesce(output_col, null_rank)
    )
