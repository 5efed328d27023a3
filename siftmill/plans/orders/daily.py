"""Daily batch jobs for the order feed."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from siftmill.functions.numbers import safe_divide, total
from siftmill.functions.times import is_in_dates
from siftmill.operators.dedup import keep_last
from siftmill.operators.joins import bucketed_lookup_join
from siftmill.operators.monitors import (
    CRITICAL,
    OK,
    InvalidRateThresholds,
    classify_invalid_rate,
)
from siftmill.plans.dates import load_by_date, in_date_range
from siftmill.plans.orders import rollup
from siftmill.plans.orders.cleaning import COMPLETED, tally_orders, valid_rows
from siftmill.plans.orders.seen_ids import SEEN_IDS, is_new, flag_seen_orders
from siftmill.plans.results import JobResult, finish, log
from siftmill.sources import files
from siftmill.sources.outputs import date_partition_path, overwrite_date_partitions
from siftmill.sources.store import Commit, Store, StoredTable
from siftmill.workspace import materialize, run_concurrently


def publish_with_quality_gate(
    feed: DataFrame,
    output_path: str,
    first: datetime.date | None = None,
    last: datetime.date | None = None,
    thresholds: InvalidRateThresholds = InvalidRateThresholds(),
) -> JobResult:
    """Write category reports for the dates from ``first`` to ``last`` that pass the quality gate.

    Each date is deduplicated and validated independently. A critical invalid row rate blocks only
    that date and clears any existing report for it. ``run_log`` records each date's counts and
    outcome. Partitions outside the range are left unchanged.
    """
    spark = feed.sparkSession
    rows_in_range = feed.filter(in_date_range("feed_date", first, last))
    orders_with_counts = tally_orders(
        rows_in_range, rollup.SALE_COLUMNS, per=["feed_date"]
    )
    totals = materialize(
        rollup.aggregate_order_totals(orders_with_counts, ["feed_date", "category"])
    )
    reconciliation_exprs = [
        expr.alias(name) for name, expr in rollup.reconciliation_aggregates().items()
    ]
    outcome = when(col("severity") == CRITICAL, "stopped").otherwise("published")
    runs = classify_invalid_rate(
        totals.groupBy("feed_date").agg(*reconciliation_exprs), thresholds
    )
    runs = runs.withColumn("outcome", outcome)

    passed_dates, failed_dates = [], []
    for run in sorted(runs.collect()):
        (failed_dates if run.severity == CRITICAL else passed_dates).append(
            run.feed_date
        )
        if run.severity != OK:
            invalid_percent = 100 * run.invalid_rate
            log.warning(
                "%s has %.1f%% invalid rows: %s",
                run.feed_date,
                invalid_percent,
                run.outcome,
            )

    report_path = f"{output_path}/category_summary"
    report = rollup.build_category_report(
        totals.filter(is_in_dates("feed_date", passed_dates)), ["feed_date"]
    )
    dates_to_clear = [
        d
        for d in failed_dates
        if files.exists(spark, date_partition_path(report_path, "feed_date", d))
    ]
    outputs = {
        "category_summary": overwrite_date_partitions(
            report, report_path, "feed_date", passed_dates + dates_to_clear
        ),
        "run_log": overwrite_date_partitions(
            runs, f"{output_path}/run_log", "feed_date"
        ),
    }
    return finish(
        "gated publish", outputs, published=len(passed_dates), stopped=len(failed_dates)
    )


ORDERS = StoredTable(
    "orders",
    "order_id STRING, line_no BIGINT, feed_date DATE, customer_id STRING,"
    " order_date TIMESTAMP_NTZ, product_id STRING, quantity BIGINT, unit_price DECIMAL(18,2),"
    " status STRING, first_feed_date DATE",
    partial(keep_last, keys=["order_id"], order_by=["feed_date"]),
    partition="first_feed_date",
    key="order_id",
)
FIRST_SEEN_DATES = StoredTable(
    "first_dates", "order_id STRING, first_feed_date DATE", bucketed_by="order_id"
)


def upsert_orders(
    feed: DataFrame, state: str, through: datetime.date | None = None
) -> JobResult:
    """Upsert each new date's valid rows into a stored table keyed by ``order_id``.

    A newer version replaces every column except ``first_feed_date``. The table is partitioned by
    that column, so a load rewrites only the partitions that contain updated orders. Within those
    partitions, only the updated rows are shuffled.
    """
    store = Store(feed.sparkSession, state)

    def load_date(rows: DataFrame, date: datetime.date, commit: Commit) -> None:
        latest_orders = keep_last(valid_rows(rows), ["order_id"], ["line_no"])
        aligned_orders = store.aligned_with(FIRST_SEEN_DATES, latest_orders)
        with_first_seen = bucketed_lookup_join(
            aligned_orders, store.read(FIRST_SEEN_DATES), "order_id", "first_feed_date"
        )
        first_seen_date = coalesce("first_feed_date", "feed_date")
        merged = commit.upsert(
            ORDERS, with_first_seen.withColumn("first_feed_date", first_seen_date)
        )
        commit.add(
            FIRST_SEEN_DATES, merged.filter(is_in_dates("first_feed_date", [date]))
        )

    metrics = load_by_date(feed, "feed_date", store, load_date, through)
    return finish("order upsert", {"orders": store.read(ORDERS)}, **metrics)


def _merge_daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_day", "category").agg(
        *[
            total(column).alias(column)
            for column in ("total_orders", "late_orders", "total_revenue")
        ],
        F.max("last_feed_date").alias("last_feed_date"),
    )


DAILY_TOTALS = StoredTable(
    "day_totals",
    "order_day DATE, category STRING, total_orders BIGINT, late_orders BIGINT,"
    " total_revenue DECIMAL(38,2), last_feed_date DATE",
    _merge_daily_totals,
)


def restate_days(
    feed: DataFrame, state: str, through: datetime.date | None = None
) -> JobResult:
    """Merge each new date's sales into a stored summary by order day and category.

    Late-arriving orders update the totals for the day they were placed. Each order ID is counted
    once, using its first valid row.
    """
    store = Store(feed.sparkSession, state)

    def load_date(rows: DataFrame, date: datetime.date, commit: Commit) -> None:
        orders_with_counts = tally_orders(rows, ["feed_date", *rollup.SALE_COLUMNS])
        new_orders = materialize(
            flag_seen_orders(orders_with_counts, store).filter(is_new())
        )
        writes = [
            partial(commit.rewrite_with, DAILY_TOTALS, _to_daily_totals(new_orders)),
            partial(commit.add, SEEN_IDS, new_orders),
        ]
        run_concurrently(feed.sparkSession, writes)

    metrics = load_by_date(feed, "feed_date", store, load_date, through)
    summary = store.read(DAILY_TOTALS).select(
        "order_day",
        "category",
        "total_orders",
        "late_orders",
        col("total_revenue").cast("double"),
        safe_divide("total_revenue", "total_orders").alias("avg_order_value"),
        "last_feed_date",
    )
    return finish("restatement", {"day_summary": summary}, **metrics)


def _to_daily_totals(orders: DataFrame) -> DataFrame:
    order_day = col("order_date").cast("date")
    return orders.filter(
        (col("status") == COMPLETED) & col("category").isNotNull()
    ).select(
        order_day.alias("order_day"),
        "category",
        lit(1).alias("total_orders"),
        (col("feed_date") > order_day).cast("int").alias("late_orders"),
        rollup.order_revenue().alias("total_revenue"),
        col("feed_date").alias("last_feed_date"),
    )
