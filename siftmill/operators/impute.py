"""Impute missing numeric values from group statistics.

A fill table holds the group keys and a ``fill_value``. It is computed separately from
``fill_nulls_by_group`` so that a job can fit on one dataset and impute another.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, percentile_approx

from siftmill.operators.groups import exact_mean_and_median
from siftmill.operators.joins import lookup_join


def mean_fills(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's mean as its ``fill_value``."""
    return df.groupBy(*by).agg(avg(column).alias("fill_value"))


def median_fills(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's exact median as its ``fill_value``."""
    return exact_mean_and_median(df, column, by).select(
        *by, col("median").alias("fill_value")
    )


def compute_approx_medians(
    df: DataFrame, column: str, by: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Estimate group medians from a fixed-size sketch, with relative rank error ``1 / accuracy``.

    ``known_count`` and ``missing_count`` are exact and computed in the same pass.
    """
    return df.groupBy(*by).agg(
        count(column).alias("known_count"),
        count_if(col(column).isNull()).alias("missing_count"),
        percentile_approx(column, 0.5, accuracy).cast("double").alias("fill_value"),
    )


def fill_nulls_by_group(
    df: DataFrame, column: str, fills_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replace nulls in ``column`` with their group's ``fill_value``.

    Values stay null if the key is null or the group has no fill value. Any other columns of
    ``fills_df`` are included in the output.
    """
    imputed = coalesce(column, "fill_value")
    return lookup_join(df, fills_df, by).withColumn(column, imputed).drop("fill_value")
