"""Process the full snapshot history by comparing each snapshot with the previous one."""

import bisect
import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from siftmill.functions.base import null_as_false
from siftmill.functions.times import is_in_dates
from siftmill.operators import changes
from siftmill.operators.changes import DELETE, UNCHANGED, SnapshotComparator
from siftmill.plans.catalogue.snapshots import (
    SNAPSHOT_DATE_COLUMN,
    PRODUCT_COMPARISON,
    get_price_changes,
)
from siftmill.plans.dates import collect_distinct_dates, in_date_range
from siftmill.plans.results import JobResult, finish
from siftmill.sources.outputs import overwrite_date_partitions
from siftmill.workspace import materialize


def _dates_to_compare(
    history: DataFrame, first: datetime.date | None, last: datetime.date | None
) -> list[datetime.date]:
    """Return the snapshot dates in a range, plus the preceding date needed for the first diff."""
    dates = collect_distinct_dates(
        history.filter(in_date_range(SNAPSHOT_DATE_COLUMN, None, last)),
        SNAPSHOT_DATE_COLUMN,
    )
    return dates[max(bisect.bisect_left(dates, first) - 1, 0) :] if first else dates


def backfill_change_reports(
    history: DataFrame,
    output_path: str,
    first: datetime.date | None = None,
    last: datetime.date | None = None,
) -> JobResult:
    """Write a change report partition for each date in a range, and summarise changes per date."""
    dates = _dates_to_compare(history, first, last)
    diffs = PRODUCT_COMPARISON.diff_series(history, SNAPSHOT_DATE_COLUMN, dates)
    reports = materialize(
        PRODUCT_COMPARISON.report(diffs, SNAPSHOT_DATE_COLUMN, "previous_date")
    )
    written_reports = overwrite_date_partitions(
        reports.drop("previous_date"), f"{output_path}/cdc_report", SNAPSHOT_DATE_COLUMN
    )
    outputs = {
        "cdc_report": written_reports.filter(
            is_in_dates(SNAPSHOT_DATE_COLUMN, dates[1:])
        ),
        "summary": changes.count_changes(
            reports, [SNAPSHOT_DATE_COLUMN, "previous_date"]
        ),
    }
    return finish("change backfill", outputs, dates_written=len(dates[1:]))


def audit_prices(
    history: DataFrame,
    output_path: str,
    first: datetime.date | None = None,
    last: datetime.date | None = None,
) -> JobResult:
    """Write the price changes for each date in a range to the ``price_audit`` log.

    The log is partitioned by date, so a rerun overwrites that date's entries instead of appending.
    """
    dates = _dates_to_compare(history, first, last)
    diffs = SnapshotComparator(
        PRODUCT_COMPARISON.keys, ("price", "updated_at")
    ).diff_series(history, SNAPSHOT_DATE_COLUMN, dates)
    price_changes = get_price_changes(diffs, SNAPSHOT_DATE_COLUMN, "previous_date")
    entries = price_changes.select(
        SNAPSHOT_DATE_COLUMN, *price_changes.drop(SNAPSHOT_DATE_COLUMN).columns
    )
    audit_log = overwrite_date_partitions(
        entries,
        f"{output_path}/price_audit",
        SNAPSHOT_DATE_COLUMN,
        even_if_empty=dates[1:],
    )
    return finish(
        "price audit", {"price_audit": audit_log}, dates_written=len(dates[1:])
    )


def versions(history: DataFrame) -> DataFrame:
    """Return one row per product version with its validity period (SCD Type 2)."""
    return PRODUCT_COMPARISON.versions(
        history,
        SNAPSHOT_DATE_COLUMN,
        collect_distinct_dates(history, SNAPSHOT_DATE_COLUMN),
    )


def find_changes_missed_by_timestamp(history: DataFrame) -> DataFrame:
    """Return the changes an incremental extract on ``updated_at`` would miss, with the reason."""
    diffs = PRODUCT_COMPARISON.diff_series(
        history,
        SNAPSHOT_DATE_COLUMN,
        collect_distinct_dates(history, SNAPSHOT_DATE_COLUMN),
    )
    change_type = col("change_type")
    updated_at = col("updated_at_new")
    reason = (
        when(change_type == DELETE, "deleted")
        .when(updated_at.isNull(), "null_timestamp")
        .otherwise("stale_timestamp")
    )
    missed_changes = diffs.filter(
        (change_type != UNCHANGED) & ~null_as_false(updated_at > col("previous_date"))
    )
    return missed_changes.select(
        SNAPSHOT_DATE_COLUMN, "product_id", change_type, reason.alias("reason")
    )
