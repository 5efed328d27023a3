"""Rebuild a product master replica from its earliest snapshot and its CDC log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siftmill.functions.text import recode
from siftmill.functions.times import date_literal, is_in_dates
from siftmill.operators import changes
from siftmill.operators.changes import (
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    SnapshotComparator,
)
from siftmill.plans.catalogue.snapshots import SNAPSHOT_DATE_COLUMN
from siftmill.plans.dates import collect_distinct_dates

# ``updated_at`` is excluded because the change log does not include it.
CDC_COMPARISON = SnapshotComparator(
    ("product_id",), ("product_name", "category", "price", "stock", "status")
)

# Maps each change type in the replica-to-snapshot diff to a drift issue type.
ISSUE_TYPES = {
    INSERT: "missing_in_replica",
    DELETE: "extra_in_replica",
    UPDATE: "values_differ",
}


def apply_log(base: DataFrame, change_log: DataFrame) -> DataFrame:
    """Apply the change log to ``base`` in commit order and add each product's ``last_change_id``."""
    columns = [*CDC_COMPARISON.keys, *CDC_COMPARISON.values]
    entries = change_log.select(
        *columns, col("change_id").alias("last_change_id"), "action"
    )
    return changes.apply_change_log(
        base.select(*columns), entries, CDC_COMPARISON.keys, "last_change_id", "action"
    )


def rebuild_replica(history: DataFrame, change_log: DataFrame) -> DataFrame:
    """Rebuild the current products by replaying the full change log on the earliest snapshot."""
    return apply_log(
        history.filter(
            is_in_dates(
                SNAPSHOT_DATE_COLUMN,
                collect_distinct_dates(history, SNAPSHOT_DATE_COLUMN)[:1],
            )
        ),
        change_log,
    )


def detect_drift(history: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return products that differ between the latest snapshot and the replica as of that date."""
    dates = collect_distinct_dates(history, SNAPSHOT_DATE_COLUMN)
    first_date, last_date = (
        date_literal(agg_fn(dates, default=None)) for agg_fn in (min, max)
    )
    change_date = col("changed_at").cast("date")
    applied_changes = change_log.filter(
        (change_date > first_date) & (change_date <= last_date)
    )
    replica = apply_log(
        history.filter(col(SNAPSHOT_DATE_COLUMN) == first_date), applied_changes
    )
    diff = CDC_COMPARISON.diff(
        replica, history.filter(col(SNAPSHOT_DATE_COLUMN) == last_date)
    )
    issues = diff.filter(col("change_type") != UNCHANGED).select(
        "product_id",
        recode("change_type", ISSUE_TYPES).alias("issue_type"),
        CDC_COMPARISON.changed_columns().alias("differing_columns"),
    )
    last_changes = applied_changes.groupBy("product_id").agg(
        F.max("change_id").alias("last_change_id")
    )
    return issues.join(last_changes, "product_id", "left")
