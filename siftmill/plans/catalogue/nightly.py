"""Nightly job that atomically updates the product table, price audit, stock alerts and summary."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from siftmill.errors import DataError
from siftmill.functions.times import date_literal, is_in_dates
from siftmill.operators.changes import count_changes
from siftmill.plans.catalogue.loads import TARGET_TABLE, apply_changes
from siftmill.plans.catalogue.snapshots import (
    SNAPSHOT_DATE_COLUMN,
    LOW_STOCK_THRESHOLD,
    PRODUCT_COMPARISON,
    get_price_changes,
    get_stock_changes,
)
from siftmill.plans.dates import commit_date, get_loaded_dates
from siftmill.plans.results import JobResult, finish
from siftmill.sources.delimited import Dialect, read_csv
from siftmill.sources.store import Commit, Store, StoredTable
from siftmill.sources.tables import PRODUCT_SNAPSHOTS
from siftmill.workspace import materialize, run_concurrently

PRICE_AUDIT = StoredTable(
    "price_audit",
    f"{SNAPSHOT_DATE_COLUMN} DATE, product_id STRING, old_price BIGINT, new_price BIGINT, updated_at DATE",
)
STOCK_ALERTS = StoredTable(
    "stock_alerts",
    f"{SNAPSHOT_DATE_COLUMN} DATE, product_id STRING, product_name STRING, old_stock BIGINT, new_stock BIGINT,"
    " low_stock BOOLEAN",
)
RUN_SUMMARIES = StoredTable(
    "run_summaries",
    f"{SNAPSHOT_DATE_COLUMN} DATE, previous_count BIGINT, current_count BIGINT, insert_count BIGINT,"
    " update_count BIGINT, delete_count BIGINT, unchanged_count BIGINT, audit_rows BIGINT,"
    " alert_rows BIGINT, low_stock_rows BIGINT",
)


def run(
    spark: SparkSession,
    export_path: str,
    date: datetime.date,
    output_path: str,
    low_stock_threshold: int = LOW_STOCK_THRESHOLD,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Apply one date's CSV export to the store at ``output_path`` and log a change summary.

    All four tables are updated in one commit, so they stay consistent if the job is interrupted.
    Rerunning a loaded date only logs its summary again. If the export is missing, unreadable or
    older than the latest loaded date, the job fails without changing anything.
    """
    store = Store(spark, output_path)
    loaded_dates = get_loaded_dates(store)
    if date not in loaded_dates:
        if loaded_dates and date < loaded_dates[-1]:
            raise DataError(
                f"the export of {date} is older than the warehouse, at {loaded_dates[-1]}"
            )
        snapshot = read_csv(
            spark, export_path, PRODUCT_SNAPSHOTS, dialect, needs_header=True
        )
        diff = materialize(PRODUCT_COMPARISON.diff(store.read(TARGET_TABLE), snapshot))
        with commit_date(store, date) as commit:
            _record(diff, date, low_stock_threshold, commit)

    tables = TARGET_TABLE, PRICE_AUDIT, STOCK_ALERTS, RUN_SUMMARIES
    outputs = {table.name: store.read(table) for table in tables}
    summary = (
        outputs[RUN_SUMMARIES.name]
        .filter(is_in_dates(SNAPSHOT_DATE_COLUMN, [date]))
        .drop(SNAPSHOT_DATE_COLUMN)
        .first()
    )
    return finish(f"nightly product run of {date}", outputs, **summary.asDict())


def _record(
    diff: DataFrame, date: datetime.date, low_stock_threshold: int, commit: Commit
) -> None:
    def append(table: StoredTable, df: DataFrame) -> DataFrame:
        return commit.add(
            table, df.withColumn(SNAPSHOT_DATE_COLUMN, date_literal(date))
        )

    write_tasks = [
        partial(append, PRICE_AUDIT, get_price_changes(diff)),
        partial(append, STOCK_ALERTS, get_stock_changes(diff, low_stock_threshold)),
        partial(apply_changes, diff, date, commit),
    ]
    audit, alerts, _ = run_concurrently(diff.sparkSession, write_tasks)
    low_stock_alerts = alerts.filter("low_stock")
    dfs_by_metric = {
        "audit_rows": audit,
        "alert_rows": alerts,
        "low_stock_rows": low_stock_alerts,
    }
    row_counts = {
        name: df.agg(count("*")).scalar() for name, df in dfs_by_metric.items()
    }
    append(RUN_SUMMARIES, count_changes(diff).withColumns(row_counts))
