"""Resumable incremental loads from the snapshot history."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from siftmill.functions.times import date_literal
from siftmill.operators.changes import drop_deleted
from siftmill.operators.dedup import keep_last
from siftmill.plans.catalogue.snapshots import SNAPSHOT_DATE_COLUMN, PRODUCT_COMPARISON
from siftmill.plans.dates import load_by_date
from siftmill.plans.results import JobResult, finish
from siftmill.sources.store import Commit, Store, StoredTable, hash_partition_expr


def _get_latest_non_deleted(rows: DataFrame) -> DataFrame:
    return drop_deleted(
        keep_last(rows, PRODUCT_COMPARISON.keys, ["last_change_date"]),
        "last_change_type",
    )


_PRODUCT_DDL = (
    "product_id STRING, product_name STRING, category STRING, price BIGINT, stock BIGINT,"
    " status STRING, updated_at DATE"
)
TARGET_TABLE = StoredTable(
    "products",
    f"{_PRODUCT_DDL}, last_change_type STRING, last_change_date DATE",
    _get_latest_non_deleted,
    hash_partition_expr("product_id"),
    key="product_id",
)
EXTRACTS = StoredTable(
    "extracts", f"{SNAPSHOT_DATE_COLUMN} DATE, {_PRODUCT_DDL}, mark_used DATE"
)


def apply_changes(diff: DataFrame, date: datetime.date, commit: Commit) -> None:
    """Merge inserts, updates and deletes into the target table, given a diff against that table."""
    changed_rows = PRODUCT_COMPARISON.change_rows(diff).withColumnRenamed(
        "change_type", "last_change_type"
    )
    commit.upsert(
        TARGET_TABLE, changed_rows.withColumn("last_change_date", date_literal(date))
    )


def load_changes(
    history: DataFrame, state: str, through: datetime.date | None = None
) -> JobResult:
    """Merge the changes in each new snapshot into the target table, keeping one row per product."""
    store = Store(history.sparkSession, state)

    def load_snapshot(snapshot: DataFrame, date: datetime.date, commit: Commit) -> None:
        apply_changes(
            PRODUCT_COMPARISON.diff(store.read(TARGET_TABLE), snapshot), date, commit
        )

    metrics = load_by_date(history, SNAPSHOT_DATE_COLUMN, store, load_snapshot, through)
    return finish("product load", {"products": store.read(TARGET_TABLE)}, **metrics)


def extract_updates(
    history: DataFrame, state: str, through: datetime.date | None = None
) -> JobResult:
    """Extract the rows updated after the stored high-water mark from each new snapshot.

    The first run is a full extract. Each extract is committed atomically with its new watermark.
    Deletes are not captured; ``history.find_changes_missed_by_timestamp`` shows what else is missed.
    """
    store = Store(history.sparkSession, state)

    def extract(snapshot: DataFrame, date: datetime.date, commit: Commit) -> None:
        stored_watermark = store.progress.get("mark")
        watermark = lit(stored_watermark).cast("date")
        updated_rows = (
            snapshot.filter(col("updated_at") > watermark)
            if stored_watermark
            else snapshot
        )
        written_rows = commit.add(
            EXTRACTS, updated_rows.withColumn("mark_used", watermark)
        )
        max_updated_at = written_rows.agg(F.max("updated_at").cast("string")).first()[0]
        commit.note["mark"] = max_updated_at or stored_watermark

    metrics = load_by_date(history, SNAPSHOT_DATE_COLUMN, store, extract, through)
    return finish("update extraction", {"extracts": store.read(EXTRACTS)}, **metrics)
