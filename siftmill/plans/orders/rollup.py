"""Sales reports by category, region and hour of day.

All reports derive from one small table of additive *totals*. The feed is therefore read once,
and totals of separate pieces or days can be merged by adding them up.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour, when

from siftmill.functions.base import ColumnLike
from siftmill.functions.numbers import safe_divide, rounded_ratio, total
from siftmill.operators.groups import top_label, with_max_flag
from siftmill.plans.orders.cleaning import CANCELLED, COMPLETED, tally_orders
from siftmill.plans.results import JobResult, finish
from siftmill.sources.delimited import Dialect, read_csv
from siftmill.sources.outputs import publish_with_counts
from siftmill.sources.tables import ORDER_FEED
from siftmill.workspace import materialize_with_metrics

# The input columns, grouping keys and additive measures of the totals table.
SALE_COLUMNS = ("order_date", "category", "quantity", "unit_price", "region", "status")
GRAIN = ("region", "category", "hour")
MEASURES = (
    "rows_in",
    "invalid_rows",
    "total_all",
    "cancelled",
    "total_orders",
    "total_quantity",
    "total_revenue",
)
MEASURES_DDL = (
    "rows_in BIGINT, invalid_rows BIGINT, total_all BIGINT, cancelled BIGINT,"
    " total_orders BIGINT, total_quantity BIGINT, total_revenue DECIMAL(38,2)"
)


def order_revenue() -> Column:
    """Return an order's exact revenue, or null if the price is null."""
    return col("quantity") * col("unit_price")


def aggregate_order_totals(
    order_counts: DataFrame, by: Sequence[ColumnLike] = GRAIN
) -> DataFrame:
    """Aggregate the output of ``cleaning.tally_orders``. ``is_seen`` orders count as duplicates."""
    is_retained = col("is_valid")
    if "is_seen" in order_counts.columns:
        is_retained &= ~col("is_seen")
    is_completed = is_retained & (col("status") == COMPLETED)
    return (
        order_counts.withColumn("hour", hour("order_date"))
        .groupBy(*by)
        .agg(
            total("copies").alias("rows_in"),
            total(when(~col("is_valid"), col("copies"))).alias("invalid_rows"),
            count_if(is_retained).alias("total_all"),
            count_if(is_retained & (col("status") == CANCELLED)).alias("cancelled"),
            count_if(is_completed).alias("total_orders"),
            total(when(is_completed, col("quantity"))).alias("total_quantity"),
            total(when(is_completed, order_revenue())).alias("total_revenue"),
        )
    )


def aggregate_feed_totals(feed: DataFrame) -> DataFrame:
    """Validate, deduplicate and aggregate a raw feed into totals."""
    return aggregate_order_totals(tally_orders(feed, SALE_COLUMNS))


def add_up(totals: DataFrame, by: Sequence[str] = GRAIN) -> DataFrame:
    """Sum the measures to merge partial totals or roll them up to a coarser grain."""
    return totals.groupBy(*by).agg(*[F.sum(name).alias(name) for name in MEASURES])


def aggregate_sales_by(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up the totals that have non-null grouping keys and at least one completed order."""
    return add_up(totals.dropna(subset=by).filter(col("total_orders") > 0), by)


def build_category_report(
    totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return completed orders, units, revenue and average order value per category."""
    return aggregate_sales_by(totals, [*extra_keys, "category"]).select(
        *extra_keys,
        "category",
        "total_orders",
        "total_quantity",
        col("total_revenue").cast("double"),
        safe_divide("total_revenue", "total_orders").alias("avg_order_value"),
    )


def build_region_report(totals: DataFrame) -> DataFrame:
    """Return completed sales, top category by revenue and cancellation rate per region.

    Ties for the top category are broken by ascending code point order.
    """
    nonempty_totals = totals.filter(col("region").isNotNull() & (col("total_all") > 0))
    region_category_totals = add_up(nonempty_totals, ["region", "category"])
    completed_revenue = when(col("total_orders") > 0, col("total_revenue"))
    return (
        region_category_totals.groupBy("region")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_revenue").cast("double").alias("total_revenue"),
            top_label("category", completed_revenue).alias("top_category"),
            F.sum("total_all").alias("total_all"),
            F.sum("cancelled").alias("cancelled"),
        )
        .withColumn("cancelled_rate", rounded_ratio("cancelled", "total_all", 4))
    )


def hourly_report(totals: DataFrame) -> DataFrame:
    """Return completed orders and revenue per hour of day.

    All hours tied for the highest order count are flagged as peaks.
    """
    hourly_sales = aggregate_sales_by(totals, ["hour"]).select(
        "hour", "total_orders", col("total_revenue").cast("double")
    )
    return with_max_flag(hourly_sales, "total_orders", "peak_flag").orderBy("hour")


def build_reports(totals: DataFrame) -> dict[str, DataFrame]:
    """Build the category, region and hourly reports, keyed by output name."""
    return {
        "category_summary": build_category_report(totals),
        "region_summary": build_region_report(totals),
        "hourly_summary": hourly_report(totals),
    }


def reconciliation_aggregates() -> dict[str, Column]:
    """Return aggregates over totals that count each input row as invalid, duplicate or retained."""
    duplicate_count = col("rows_in") - col("invalid_rows") - col("total_all")
    return {
        "rows_in": total("rows_in"),
        "invalid_rows": total("invalid_rows"),
        "duplicate_rows": total(duplicate_count),
        "kept_rows": total("total_all"),
    }


def run(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Validate and deduplicate a CSV order feed, and write the three sales reports."""
    feed = read_csv(spark, source_path, ORDER_FEED, dialect)
    totals, metrics = materialize_with_metrics(
        aggregate_feed_totals(feed), **reconciliation_aggregates()
    )
    outputs, row_counts = publish_with_counts(build_reports(totals), output_path)
    return finish("order rollup", outputs, **metrics, **row_counts)
