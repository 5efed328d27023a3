"""Replay warehouse tables through the streaming jobs.

Each table is delivered as files in three chunks, and the stream is restarted between chunks.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftmill.sources.delimited import ROUND_TRIP_DIALECT
from siftmill.sources.landing import as_lines, as_packs, deliver_in_chunks
from siftmill.sources.store import Store
from siftmill.sources.tables import (
    APP_LOG_LINES,
    ORDER_DOCUMENTS,
    ORDER_FEED,
    PRODUCT_CHANGE_LOG,
)
from siftmill.streaming import changelog, documents, error_windows, orders
from siftmill.streaming.runner import StreamConfig, open_store
from siftmill.workspace import scratch_path

StreamStarter = Callable[..., StreamingQuery]


def _replay(
    spark: SparkSession, deliveries: Iterable[str], start: StreamStarter
) -> Store:
    output = scratch_path(spark, "stream")
    config = StreamConfig(state_partitions=spark.sparkContext.defaultParallelism)
    for landing_path in deliveries:
        start(spark, landing_path, output, pace=config).awaitTermination()
    return open_store(spark, output)


def _replay_orders(spark: SparkSession, warehouse: str, start: StreamStarter) -> Store:
    deliveries = deliver_in_chunks(ORDER_FEED.load(spark, warehouse), "line_no")
    return _replay(spark, deliveries, partial(start, dialect=ROUND_TRIP_DIALECT))


def stream_order_dedup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the valid, deduplicated orders written by the stream."""
    return _replay_orders(spark, warehouse, orders.start_dedup).read(
        orders.ACCEPTED_ORDERS
    )


def stream_running_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """The final running totals by category, region and hour of day."""
    return orders.running_totals(
        _replay_orders(spark, warehouse, orders.start_running_totals)
    )


def stream_hourly_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the final sales per hourly window and category, including late orders."""
    return orders.hourly_sales(
        _replay_orders(spark, warehouse, orders.start_hourly_sales)
    )


def stream_error_windows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the final per-minute error rates and alert flags for the application log."""
    deliveries = deliver_in_chunks(
        APP_LOG_LINES.load(spark, warehouse), "line_no", as_lines
    )
    return error_windows.windows(_replay(spark, deliveries, error_windows.start))


def stream_changelog_apply(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the product replica after replaying the change log out of order."""
    deliveries = deliver_in_chunks(
        PRODUCT_CHANGE_LOG.load(spark, warehouse), F.hash("change_id")
    )
    start = partial(changelog.start, dialect=ROUND_TRIP_DIALECT)
    return changelog.products(_replay(spark, deliveries, start))


def stream_order_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the order overview after all documents have been ingested."""
    deliveries = deliver_in_chunks(
        ORDER_DOCUMENTS.load(spark, warehouse), "doc_no", as_packs
    )
    start = partial(documents.start, packs=True)
    return documents.order_overview(_replay(spark, deliveries, start))
