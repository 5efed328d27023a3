"""Order jobs and reports that run on the ``order_feed`` table of a warehouse directory."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from siftmill.operators import crosstabs
from siftmill.operators.dedup import drop_non_unique_keys
from siftmill.operators.monitors import profile_columns
from siftmill.plans.orders import (
    analysis,
    compact_dedup,
    daily,
    health,
    incremental,
    large_file,
    load_test,
    rollup,
)
from siftmill.plans.orders.cleaning import (
    ORDER_DETAIL_COLUMNS,
    clean_orders,
    run_quarantine,
)
from siftmill.sources.delimited import ROUND_TRIP_DIALECT
from siftmill.sources.landing import as_one_csv, land, deliver_in_chunks
from siftmill.sources.tables import ORDER_FEED
from siftmill.workspace import materialize, scratch_path


def orders_cleaned(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the first valid record received for each order."""
    orders = clean_orders(ORDER_FEED.load(spark, warehouse))
    return orders.select("order_id", *orders.drop("order_id").columns)


def order_rollup_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay the feed as CSV through the rollup job and return the written region report."""
    source_path = land(ORDER_FEED.load(spark, warehouse))
    return rollup.run(
        spark, source_path, scratch_path(spark, "rollup"), ROUND_TRIP_DIALECT
    )["region_summary"]


def order_rollup_incremental_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Roll up the feed in three chunks, restarting between them, and return the category report."""
    output_path = scratch_path(spark, "rollup")
    for landing_dir in deliver_in_chunks(ORDER_FEED.load(spark, warehouse), "line_no"):
        result = incremental.run(
            spark, landing_dir, output_path, dialect=ROUND_TRIP_DIALECT
        )
    return result["category_summary"]


def large_csv_load_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the feed from one CSV file in eleven chunks, with a restart, and return the ledger."""
    feed = ORDER_FEED.load(spark, warehouse)
    output_path = scratch_path(spark, "loaded")
    source_path = land(feed.drop("feed_date"), as_one_csv)
    rows_per_chunk = math.ceil(feed.count() / 11)
    dialect = replace(ROUND_TRIP_DIALECT, multiline=None)
    for max_chunks in (5, None):
        result = large_file.run(
            spark, source_path, output_path, max(rows_per_chunk, 1), max_chunks, dialect
        )
    return result["ledger"]


def order_category_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return completed orders, units, revenue and average order value per category."""
    return rollup.build_category_report(
        rollup.aggregate_feed_totals(ORDER_FEED.load(spark, warehouse))
    )


def order_region_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return sales, top category and cancellation rate per region."""
    return rollup.build_region_report(
        rollup.aggregate_feed_totals(ORDER_FEED.load(spark, warehouse))
    )


def order_hourly_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return completed orders and revenue per hour of day, with the peak hours flagged."""
    return rollup.hourly_report(
        materialize(rollup.aggregate_feed_totals(ORDER_FEED.load(spark, warehouse)))
    )


def order_run_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the invalid, duplicate and retained rows in each daily file."""
    return health.compute_run_counts(ORDER_FEED.load(spark, warehouse))


def order_resend_conflicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find duplicate orders with conflicting values, which deduplication discards."""
    return health.find_conflicting_duplicates(ORDER_FEED.load(spark, warehouse))


def orders_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the quarantined rows with all the validation rules that each one fails."""
    result = run_quarantine(
        ORDER_FEED.load(spark, warehouse), scratch_path(spark, "quarantine")
    )
    validated_columns = (
        "quantity",
        "unit_price",
        "order_date",
        "customer_id",
        "product_id",
    )
    id_columns = "line_no", "feed_date", "order_id"
    return result["quarantined_rows"].select(
        *id_columns, *validated_columns, "failed_rules"
    )


def invalid_rate_gate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Classify each daily file by its invalid row rate."""
    return health.compute_invalid_rates(ORDER_FEED.load(spark, warehouse))


def volume_drop_alert(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count orders per calendar day and flag volume drops of 30% or more."""
    return health.detect_volume_drops(ORDER_FEED.load(spark, warehouse))


def order_feed_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile the raw feed's business columns: nulls, blanks, distinct values and ranges."""
    return profile_columns(
        ORDER_FEED.load(spark, warehouse).drop("line_no", "feed_date")
    )


def orders_never_resent(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the raw rows whose order id appears exactly once."""
    raw_orders = ORDER_FEED.load(spark, warehouse).select(*ORDER_DETAIL_COLUMNS)
    return drop_non_unique_keys(raw_orders, ["order_id"])


def customer_latest_order(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each customer's most recent order, regardless of arrival time."""
    latest_orders = analysis.get_latest_order_per_customer(
        orders_cleaned(spark, warehouse)
    )
    return latest_orders.select(
        "customer_id", *[name for name in ORDER_DETAIL_COLUMNS if name != "customer_id"]
    )


def customer_first_last(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each customer's first and last known region and payment method."""
    return analysis.get_first_and_last_attributes(orders_cleaned(spark, warehouse))


def repeat_customer_orders(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all orders from customers with at least two orders."""
    output_columns = (
        "order_id",
        "customer_id",
        "order_date",
        "quantity",
        "unit_price",
        "status",
    )
    orders = materialize(orders_cleaned(spark, warehouse).select(*output_columns))
    return analysis.filter_repeat_customer_orders(orders)


def region_category_pivot(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pivot completed order revenue with regions as rows and categories as columns."""
    return analysis.pivot_revenue_by_region_and_category(
        orders_cleaned(spark, warehouse)
    )


def region_status_margins(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count orders by region and status, with marginal totals."""
    return analysis.count_by_region_and_status(orders_cleaned(spark, warehouse))


def payment_status_shares(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cross-tabulate orders by payment method and status as row, column and overall proportions."""
    orders = orders_cleaned(spark, warehouse)
    return crosstabs.crosstab_proportions(
        orders, "payment_method", "status", "order_count"
    )


def orders_sorted_export(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export clean orders by region and descending revenue, and return them with sort positions."""
    orders = orders_cleaned(spark, warehouse)
    path = scratch_path(spark, "export")
    return analysis.with_sort_positions(analysis.export_sorted(orders, path))


def gated_daily_publish(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish and return the category reports of all daily files that pass the quality gate."""
    feed = ORDER_FEED.load(spark, warehouse)
    return daily.publish_with_quality_gate(feed, scratch_path(spark, "published"))[
        "category_summary"
    ]


def orders_daily_upsert(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert every daily file and return the stored order table."""
    feed = ORDER_FEED.load(spark, warehouse)
    return daily.upsert_orders(feed, scratch_path(spark, "orders"))["orders"]


def late_order_restatement(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge every daily file and return the stored sales by order day."""
    feed = ORDER_FEED.load(spark, warehouse)
    return daily.restate_days(feed, scratch_path(spark, "restated"))["day_summary"]


def approx_seen_id_dedup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count retained and dropped rows per daily file when deduplicating ids with Bloom filters."""
    feed = ORDER_FEED.load(spark, warehouse)
    return compact_dedup.run(feed, scratch_path(spark, "seen"))["day_counts"]


def load_test_orders_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write a load-test feed as large as the real one, and count its faults from the files."""
    spec = load_test.FeedSpec(orders=ORDER_FEED.load(spark, warehouse).count())
    written_feed = load_test.run(spark, spec, scratch_path(spark, "load-test"))[
        "orders"
    ]
    return load_test.count_faults(written_feed)
