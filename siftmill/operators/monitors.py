"""Data quality monitors for a daily feed: invalid row rate, volume and column profiles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.types import NumericType, StringType

from siftmill.functions.base import null_as_false, verbatim
from siftmill.functions.numbers import safe_divide, total
from siftmill.functions.text import is_filled

OK = "OK"
WARNING = "WARNING"
CRITICAL = "CRITICAL"


@dataclass(frozen=True)
class InvalidRateThresholds:
    """Invalid row percentages above which a batch triggers a warning or is stopped."""

    warn_percent: float = 5
    stop_percent: float = 10


def classify_invalid_rate(
    counts: DataFrame, thresholds: InvalidRateThresholds = InvalidRateThresholds()
) -> DataFrame:
    """Add ``invalid_rate`` and ``severity``, computed from ``rows_in`` and ``invalid_rows``.

    A rate exactly equal to a threshold gets the lower severity.
    """

    def exceeds_threshold(percent: float) -> Column:
        return col("invalid_rows") * 100 > col("rows_in") * percent

    severity = (
        when(exceeds_threshold(thresholds.stop_percent), CRITICAL)
        .when(exceeds_threshold(thresholds.warn_percent), WARNING)
        .otherwise(OK)
    )
    rate = safe_divide("invalid_rows", "rows_in", default=0.0)
    return counts.withColumns({"invalid_rate": rate, "severity": severity})


def compute_volume_changes(
    daily_df: DataFrame, date_col: str, count_col: str, drop_percent: float = 30
) -> DataFrame:
    """Compute day-over-day volume changes, treating missing dates as a count of 0.

    ``daily_df`` has one row per day, so the date range bounds the unpartitioned windows.
    """
    date_window = Window.orderBy(date_col)
    gap_end_date = coalesce(date_sub(lead(date_col).over(date_window), 1), date_col)
    gap_filled_df = (
        daily_df.withColumn("_until", gap_end_date)
        .select(
            date_col,
            count_col,
            explode(sequence(lit(0), datediff("_until", date_col))).alias("_n"),
        )
        .select(
            date_add(date_col, col("_n")).alias(date_col),
            when(col("_n") == 0, col(count_col)).otherwise(0).alias(count_col),
        )
    )
    previous_count = col("previous_count")
    change = col(count_col) - previous_count
    return gap_filled_df.withColumn(
        "previous_count", lag(count_col).over(date_window)
    ).withColumns(
        {
            "change_rate": safe_divide(change, previous_count),
            "is_alert": null_as_false(
                (previous_count > 0) & (change * 100 <= previous_count * -drop_percent)
            ),
        }
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, blank and exact distinct counts, and numeric min and max.

    A single scan counts (column, value) pairs, distributing distinct values across the cluster.
    """
    fields = df.schema.fields
    string_values = array(*[verbatim(field.name).cast("string") for field in fields])
    value_counts = (
        df.select(posexplode(string_values).alias("column_no", "value"))
        .groupBy("column_no", "value")
        .agg(count("*").alias("rows"))
    )
    all_columns_df = df.sparkSession.range(len(fields), numPartitions=1).select(
        col("id").cast("int").alias("column_no")
    )

    def has_type(data_type: type) -> Column:
        indices = [
            i for i, field in enumerate(fields) if isinstance(field.dataType, data_type)
        ]
        return col("column_no").isin(indices)

    value, row_count = col("value"), col("rows")
    is_blank = has_type(StringType) & value.isNotNull() & ~is_filled(value)
    numeric_value = when(has_type(NumericType), value.try_cast("double"))
    return (
        value_counts.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy(get(lit(df.columns), "column_no").alias("column_name"))
        .agg(
            total(row_count).alias("row_count"),
            total(when(value.isNull(), row_count)).alias("null_count"),
            total(when(is_blank, row_count)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
