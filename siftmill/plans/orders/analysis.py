"""Per-customer views, pivot tables and a globally sorted export of the cleaned orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
)

from siftmill.operators import crosstabs
from siftmill.operators.dedup import keep_last
from siftmill.operators.groups import first_known, filter_groups, last_known
from siftmill.operators.ordering import positions_to_row_numbers
from siftmill.plans.orders.cleaning import CANCELLED, COMPLETED, RETURNED
from siftmill.plans.orders.rollup import order_revenue
from siftmill.sources.delimited import write_csv
from siftmill.sources.files import file_position

# Product categories, in report column order.
CATEGORIES = (
    "audio",
    "appliance",
    "apparel",
    "footwear",
    "pantry",
    "drinks",
    "fiction",
    "manuals",
)


def get_latest_order_per_customer(orders: DataFrame) -> DataFrame:
    """Return each customer's latest order by ``order_date``, breaking ties by latest arrival."""
    return keep_last(orders, ["customer_id"], ["order_date", "line_no"])


def get_first_and_last_attributes(orders: DataFrame) -> DataFrame:
    """Return each customer's first and last non-null region and payment method by arrival order."""
    agg_exprs = [
        agg_func(column, "line_no").alias(f"{prefix}_{column}")
        for column in ("region", "payment_method")
        for prefix, agg_func in (("first", first_known), ("last", last_known))
    ]
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"), *agg_exprs
    )


def filter_repeat_customer_orders(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Keep orders of customers with at least ``min_orders``, counted in ``customer_orders``."""
    order_count = count("*").alias("customer_orders")
    return filter_groups(
        orders,
        ["customer_id"],
        order_count,
        having=col("customer_orders") >= min_orders,
    )


def pivot_revenue_by_region_and_category(
    orders: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Pivot each region's completed-order revenue into ``categories`` and ``other_categories``."""
    return crosstabs.pivot_values(
        orders.filter(col("status") == COMPLETED),
        "region",
        "category",
        {category: category for category in categories},
        coalesce(order_revenue(), lit(0)),
        lambda revenue: F.sum(revenue).cast("double"),
        other="other_categories",
    )


def count_by_region_and_status(orders: DataFrame) -> DataFrame:
    """Count orders by region and status, with row, column and grand totals."""
    statuses = {status: status for status in (COMPLETED, CANCELLED, RETURNED)}
    counts = crosstabs.pivot_counts(
        orders, "region", "status", statuses, other="other_statuses"
    )
    return crosstabs.with_margins(counts, "region")


def export_sorted(orders: DataFrame, path: str) -> DataFrame:
    """Write orders as CSV, globally sorted by region and descending revenue in file name order."""
    export_rows = orders.select(
        "order_id", "line_no", "region", order_revenue().alias("revenue")
    )
    sort_keys = asc_nulls_last("region"), desc_nulls_last("revenue"), "line_no"
    return write_csv(export_rows.orderBy(*sort_keys), path)


def with_sort_positions(exported: DataFrame) -> DataFrame:
    """Add ``sort_position``, the row number across the files written by ``export_sorted``."""
    with_positions = exported.select(file_position().alias("sort_position"), "*")
    numbered = positions_to_row_numbers(with_positions, "sort_position")
    return numbered.withColumn("revenue", col("revenue").cast("double"))
