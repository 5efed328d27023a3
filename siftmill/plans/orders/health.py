"""Data quality metrics for the daily order feed files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from siftmill.functions.base import concat_flag_names
from siftmill.functions.numbers import total
from siftmill.operators.joins import lookup_join
from siftmill.operators.monitors import (
    InvalidRateThresholds,
    classify_invalid_rate,
    compute_volume_changes,
)
from siftmill.operators.quality import fails, passes_rules
from siftmill.plans.orders.cleaning import order_rules, valid_rows


def _count_daily_rows(feed: DataFrame) -> DataFrame:
    return feed.groupBy("feed_date").agg(
        count("*").alias("rows_in"),
        count_if(fails(order_rules())).alias("invalid_rows"),
    )


def compute_run_counts(feed: DataFrame) -> DataFrame:
    """Count invalid, duplicate and retained rows per feed date, deduplicating across dates."""
    is_valid = col("is_valid")
    daily_order_counts = (
        feed.withColumn("is_valid", ~fails(order_rules()))
        .groupBy(
            when(is_valid, col("order_id")).alias("order_id"), "is_valid", "feed_date"
        )
        .agg(count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    # Pre-aggregation leaves one row per order and date, so window partitions stay small.
    is_first = col("line_no") == F.min("line_no").over(
        Window.partitionBy("order_id", "is_valid")
    )
    input_count = total("copies")
    retained_count = count_if("is_kept")
    invalid_count = total(when(~is_valid, col("copies")))
    return (
        daily_order_counts.withColumn("is_kept", is_valid & is_first)
        .groupBy("feed_date")
        .agg(
            input_count.alias("rows_in"),
            invalid_count.alias("invalid_rows"),
            (input_count - invalid_count - retained_count).alias("duplicate_rows"),
            retained_count.alias("kept_rows"),
        )
    )


def compute_invalid_rates(
    feed: DataFrame, thresholds: InvalidRateThresholds = InvalidRateThresholds()
) -> DataFrame:
    """Compute the invalid row rate per feed date and classify it as OK, WARNING or CRITICAL."""
    return classify_invalid_rate(_count_daily_rows(feed), thresholds)


def detect_volume_drops(feed: DataFrame, drop_percent: float = 30) -> DataFrame:
    """Count distinct valid orders per calendar day and flag sharp drops, including missing files."""
    valid_order_id = when(passes_rules(order_rules()), col("order_id"))
    daily_counts = feed.groupBy("feed_date").agg(
        count_distinct(valid_order_id).alias("order_count")
    )
    return compute_volume_changes(
        daily_counts, "feed_date", "order_count", drop_percent
    )


def find_conflicting_duplicates(feed: DataFrame) -> DataFrame:
    """Return the orders whose valid duplicates conflict, along with the differing columns.

    Keeping the first row is lossless only when duplicates are identical. To avoid pairwise
    comparisons, a column is flagged if its min and max differ or it mixes nulls and non-nulls.
    """
    row_count = count("*")
    compared_columns = [
        column
        for column in feed.columns
        if column not in ("line_no", "feed_date", "order_id")
    ]
    conflict_flags = {
        column: (F.min(column) != F.max(column))
        | count(column).between(1, row_count - 1)
        for column in compared_columns
    }
    duplicate_ids = (
        feed.groupBy("order_id").count().filter(col("count") > 1).select("order_id")
    )
    orders = (
        lookup_join(
            valid_rows(feed), duplicate_ids, ["order_id"], "semi", null_safe=True
        )
        .groupBy("order_id")
        .agg(
            row_count.alias("copies"),
            F.min("line_no").alias("kept_line_no"),
            F.max("line_no").alias("last_line_no"),
            concat_flag_names(conflict_flags).alias("differing_columns"),
        )
    )
    return orders.filter(col("differing_columns") != "")
