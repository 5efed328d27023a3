"""Streaming deduplication and running totals for the order feed.

The first valid row for each order is kept, even if a duplicate arrives late or with different
values. Columns are mapped using each CSV file's own header. If line numbers are absent, rows
within a batch are ordered by file name and position.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from siftmill.functions.text import format_two_digits
from siftmill.functions.times import truncate_timestamp
from siftmill.plans.orders import rollup
from siftmill.plans.orders.cleaning import (
    ORDER_DETAIL_COLUMNS,
    with_default_counts,
    valid_rows,
)
from siftmill.plans.orders.incremental import TOTALS
from siftmill.sources.delimited import Dialect
from siftmill.sources.drifting import read_records
from siftmill.sources.outputs import publish
from siftmill.sources.store import Commit, Store, StoredTable
from siftmill.sources.tables import ORDER_FEED
from siftmill.streaming.first_arrivals import StreamDeduplicator
from siftmill.streaming.runner import StreamConfig, start_stream

ACCEPTED_ORDERS = StoredTable(
    "orders",
    "order_id STRING, line_no BIGINT, customer_id STRING, order_date TIMESTAMP_NTZ,"
    " product_id STRING, quantity BIGINT, unit_price DECIMAL(18,2), status STRING",
)
HOUR_TOTALS = StoredTable(
    "hour_totals",
    f"hour_start TIMESTAMP_NTZ, category STRING, {rollup.MEASURES_DDL}",
    partial(rollup.add_up, by=["hour_start", "category"]),
)


def _start(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig,
    dialect: Dialect,
    columns: Sequence[str],
    process_orders: Callable[[DataFrame, Commit], object],
    refresh_reports: Callable[[Store], object] | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Start a stream that passes ``columns`` of each batch's new, valid orders to ``process_orders``."""
    reader = spark.readStream.options(**pace.source_options)
    feed_df = read_records(reader, source, ORDER_FEED, dialect)
    arrival_order = struct("line_no", "file", "record_no").alias("arrival")
    valid_df = valid_rows(feed_df).select(
        *dict.fromkeys(["order_id", *columns]), arrival_order
    )
    deduplicator = StreamDeduplicator("order_id", "arrival", forget_after)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        process_orders(deduplicator.pick(batch_df), commit)

    return start_stream(
        deduplicator.announce(valid_df), output, process_batch, pace, refresh_reports
    )


def start_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig = StreamConfig(),
    forget_after: str | None = None,
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Start a stream that appends valid, deduplicated orders from CSV files to a stored table.

    Set ``forget_after`` to bound the state when duplicates are known to arrive within that interval.
    """

    def append_orders(orders_df: DataFrame, commit: Commit) -> None:
        commit.add(ACCEPTED_ORDERS, orders_df)

    return _start(
        spark,
        source,
        output,
        pace,
        dialect,
        ORDER_DETAIL_COLUMNS,
        append_orders,
        None,
        forget_after,
    )


def start_running_totals(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig = StreamConfig(),
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Rewrite the category, region and hourly sales reports after each batch of CSV files."""

    def update_totals(orders_df: DataFrame, commit: Commit) -> None:
        commit.rewrite_with(
            TOTALS, rollup.aggregate_order_totals(with_default_counts(orders_df))
        )

    def refresh_reports(store: Store) -> None:
        publish(rollup.build_reports(store.read(TOTALS)), output)

    return _start(
        spark,
        source,
        output,
        pace,
        dialect,
        rollup.SALE_COLUMNS,
        update_totals,
        refresh_reports,
    )


def running_totals(store: Store) -> DataFrame:
    """Return the current totals by category, by region and by hour of day in long format."""
    measures = (
        "total_all",
        "cancelled",
        "total_orders",
        "total_quantity",
        "total_revenue",
    )
    return (
        store.read(TOTALS)
        .filter(col("total_all") > 0)
        .withColumn("hour", format_two_digits("hour"))
        .unpivot(list(measures), list(rollup.GRAIN), "dimension", "dimension_value")
        .dropna(subset=["dimension_value"])
        .groupBy("dimension", "dimension_value")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("total_revenue", col("total_revenue").cast("double"))
    )


def start_hourly_sales(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig = StreamConfig(),
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Start a stream that stores totals per hour and category; late orders update their event hour."""
    group_by = [
        truncate_timestamp("hour", "order_date").alias("hour_start"),
        "category",
    ]

    def update_totals(orders_df: DataFrame, commit: Commit) -> None:
        commit.rewrite_with(
            HOUR_TOTALS,
            rollup.aggregate_order_totals(with_default_counts(orders_df), group_by),
        )

    return _start(
        spark, source, output, pace, dialect, rollup.SALE_COLUMNS, update_totals
    )


def hourly_sales(store: Store) -> DataFrame:
    """Return the current totals of completed sales per hourly window and category."""
    sales_df = store.read(HOUR_TOTALS).filter(
        col("category").isNotNull() & (col("total_orders") > 0)
    )
    revenue = col("total_revenue").cast("double")
    return sales_df.select(
        "hour_start", "category", "total_orders", "total_quantity", revenue
    )
