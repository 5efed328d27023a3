"""Incremental and backfill jobs that run by date or chunk and preserve earlier results."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from siftmill.cli.arguments import (
    SOURCE_ARG,
    CommandRegistry,
    source_argument,
    make_argument,
    csv_options,
    date_argument,
    dialect_from_args,
)
from siftmill.operators.monitors import InvalidRateThresholds
from siftmill.plans.catalogue import history, loads, nightly, snapshots
from siftmill.plans.orders import compact_dedup, daily, incremental, large_file
from siftmill.plans.results import JobResult
from siftmill.sources.adhoc import open_source
from siftmill.sources.outputs import publish, write_table
from siftmill.sources.tables import ORDER_FEED, PRODUCT_SNAPSHOTS

commands = CommandRegistry()

FEED_ARG = source_argument("source", "the order feed with its feed_date")
SNAPSHOTS_ARG = source_argument("source", "all snapshots with their snapshot_date")
DATED_OUTPUT_ARG = make_argument(
    "output", help="folder for the results; only the dates run are replaced"
)
DATE_RANGE_ARGS = (
    date_argument("--first", "first date to run; the earliest by default"),
    date_argument("--last", "last date to run; the latest by default"),
)
STATE_ARG = make_argument(
    "state", help="folder in which the job keeps its tables and its progress"
)
EXPORT_ARG = make_argument(
    "--export", metavar="FOLDER", help="also write each table to one Parquet folder"
)
INCREMENTAL_ARGS = (
    STATE_ARG,
    date_argument("--through", "stop after this date"),
    EXPORT_ARG,
)
MAX_PIECES_ARG = make_argument(
    "--max-pieces", type=int, help="stop after this many pieces"
)


def _read_order_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_source(
        spark, args.source, replace(ORDER_FEED, optional=("payment_method",))
    )


def _read_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_source(spark, args.source, replace(PRODUCT_SNAPSHOTS, optional=()))


def _run_incremental_job(
    job: Callable[..., JobResult], df: DataFrame, args: Namespace
) -> JobResult:
    return _export_if_requested(job(df, args.state, args.through), args)


def _export_if_requested(result: JobResult, args: Namespace) -> JobResult:
    if args.export:
        publish(result.outputs, args.export, write_table)
    return result


@commands.add(
    SOURCE_ARG,
    make_argument("output", help="folder for the reports and the job's progress"),
    make_argument("--piece-rows", type=int, default=incremental.CHUNK_ROWS),
    MAX_PIECES_ARG,
    csv_options,
)
def order_rollup_incremental(spark: SparkSession, args: Namespace) -> JobResult:
    """Roll up unprocessed order files, persisting seen ids and running totals between runs."""
    chunk_options = args.piece_rows, args.max_pieces
    return incremental.run(
        spark, args.source, args.output, *chunk_options, dialect_from_args(args)
    )


@commands.add(
    make_argument("source", help="one CSV file of orders"),
    STATE_ARG,
    make_argument("--piece-rows", type=int, default=large_file.PIECE_ROWS),
    MAX_PIECES_ARG,
    EXPORT_ARG,
    csv_options,
)
def load_order_file(spark: SparkSession, args: Namespace) -> JobResult:
    """Load a large order file into a typed table in resumable chunks, auditing each chunk."""
    options = args.piece_rows, args.max_pieces, dialect_from_args(args)
    return _export_if_requested(
        large_file.run(spark, args.source, args.state, *options), args
    )


@commands.add(
    FEED_ARG,
    DATED_OUTPUT_ARG,
    *DATE_RANGE_ARGS,
    make_argument(
        "--warn-percent", type=float, default=InvalidRateThresholds.warn_percent
    ),
    make_argument(
        "--stop-percent", type=float, default=InvalidRateThresholds.stop_percent
    ),
)
def publish_daily(spark: SparkSession, args: Namespace) -> JobResult:
    """Publish the category report for each daily order file that passes the quality gate."""
    thresholds = InvalidRateThresholds(args.warn_percent, args.stop_percent)
    return daily.publish_with_quality_gate(
        _read_order_feed(spark, args), args.output, args.first, args.last, thresholds
    )


@commands.add(FEED_ARG, *INCREMENTAL_ARGS)
def upsert_orders(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert each new day's orders into the target table, keeping the latest version of each."""
    return _run_incremental_job(
        daily.upsert_orders, _read_order_feed(spark, args), args
    )


@commands.add(FEED_ARG, *INCREMENTAL_ARGS)
def restate_days(spark: SparkSession, args: Namespace) -> JobResult:
    """Incrementally update sales by order date, restating days with late-arriving orders."""
    return _run_incremental_job(daily.restate_days, _read_order_feed(spark, args), args)


@commands.add(FEED_ARG, *INCREMENTAL_ARGS)
def dedup_orders(spark: SparkSession, args: Namespace) -> JobResult:
    """Deduplicate orders across days, tracking seen ids in Bloom filters."""
    return _run_incremental_job(compact_dedup.run, _read_order_feed(spark, args), args)


@commands.add(SNAPSHOTS_ARG, DATED_OUTPUT_ARG)
def export_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Export snapshots as one CSV directory per date."""
    snapshots.export_history(_read_snapshots(spark, args), args.output)


@commands.add(SNAPSHOTS_ARG, DATED_OUTPUT_ARG, *DATE_RANGE_ARGS)
def backfill_changes(spark: SparkSession, args: Namespace) -> JobResult:
    """Backfill change reports by comparing each snapshot with the previous one."""
    return history.backfill_change_reports(
        _read_snapshots(spark, args), args.output, args.first, args.last
    )


@commands.add(SNAPSHOTS_ARG, DATED_OUTPUT_ARG, *DATE_RANGE_ARGS)
def audit_prices(spark: SparkSession, args: Namespace) -> JobResult:
    """Log every price change between consecutive snapshots."""
    return history.audit_prices(
        _read_snapshots(spark, args), args.output, args.first, args.last
    )


@commands.add(SNAPSHOTS_ARG, *INCREMENTAL_ARGS)
def load_products(spark: SparkSession, args: Namespace) -> JobResult:
    """Incrementally update the product table with the changes from each new snapshot."""
    return _run_incremental_job(loads.load_changes, _read_snapshots(spark, args), args)


@commands.add(SNAPSHOTS_ARG, *INCREMENTAL_ARGS)
def extract_updates(spark: SparkSession, args: Namespace) -> JobResult:
    """Extract products updated since the stored high-water mark from each new snapshot."""
    return _run_incremental_job(
        loads.extract_updates, _read_snapshots(spark, args), args
    )


@commands.add(
    make_argument("source", help="the night's CSV export of the product master"),
    date_argument("date", "the date of the export"),
    STATE_ARG,
    make_argument(
        "--low-stock",
        type=int,
        default=snapshots.LOW_STOCK_THRESHOLD,
        help="the most that is low",
    ),
    EXPORT_ARG,
    csv_options,
)
def nightly_products(spark: SparkSession, args: Namespace) -> JobResult:
    """Update the product table, price audit and stock alerts from a nightly export."""
    result = nightly.run(
        spark,
        args.source,
        args.date,
        args.state,
        args.low_stock,
        dialect_from_args(args),
    )
    return _export_if_requested(result, args)
