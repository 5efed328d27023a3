"""Global row offsets (exclusive prefix sums), computed without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from siftmill.functions.base import ColumnLike
from siftmill.operators.joins import lookup_join
from siftmill.workspace import materialize_as_table


def with_offsets(
    df: DataFrame, order_by: Sequence[ColumnLike], size_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``size_col`` over all preceding rows.

    ``order_by`` must define a total order with no ties. The range partitions are materialized
    before they are summed, so a task retry cannot move rows between them.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_run", spark_partition_id()
    )
    materialized = materialize_as_table(partitioned)
    cumulative_window = (
        Window.partitionBy("_run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets = materialized.withColumn(
        output_col, F.sum(size_col).over(cumulative_window) - col(size_col)
    )
    joined = lookup_join(
        local_offsets,
        compute_partition_offsets(materialized, "_run", size_col),
        ["_run"],
        "inner",
    )
    return joined.select(
        *df.columns, (col(output_col) + col("run_start")).alias(output_col)
    )


def compute_partition_offsets(
    df: DataFrame, partition_col: str, size_col: str
) -> DataFrame:
    """Return ``partition_col`` and ``run_start``, the sum of ``size_col`` over earlier partitions.

    Each value of ``partition_col`` identifies the rows of one task.
    """
    totals = df.groupBy(partition_col).agg(F.sum(size_col).alias(size_col))
    return totals.select(
        partition_col,
        (F.sum(size_col).over(Window.orderBy(partition_col)) - col(size_col)).alias(
            "run_start"
        ),
    )
