"""Product master jobs that run on the snapshots and change log in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from siftmill.operators import reshape
from siftmill.operators.changes import count_changes
from siftmill.operators.custom import apply_row_udf
from siftmill.operators.joins import full_outer_join
from siftmill.plans.catalogue import history, loads, nightly, replica, snapshots
from siftmill.plans.catalogue.snapshots import SNAPSHOT_DATE_COLUMN, PRODUCT_COMPARISON
from siftmill.plans.dates import collect_distinct_dates
from siftmill.sources.adhoc import run_sql
from siftmill.sources.delimited import ROUND_TRIP_DIALECT
from siftmill.sources.landing import deliver_tables
from siftmill.sources.outputs import date_partition_path
from siftmill.sources.store import Store
from siftmill.sources.tables import PRODUCT_CHANGE_LOG, PRODUCT_SNAPSHOTS
from siftmill.workspace import scratch_path

HIGH_PRICE = 10_000

EXPENSIVE_PRODUCTS = f"""
SELECT snapshot_date, category, count(*) AS product_count, avg(price) AS avg_price
FROM exported_snapshots WHERE price > {HIGH_PRICE} GROUP BY snapshot_date, category"""


def _load_latest_snapshot_pair(
    spark: SparkSession, warehouse: str
) -> tuple[DataFrame, DataFrame]:
    return snapshots.get_latest_snapshot_pair(PRODUCT_SNAPSHOTS.load(spark, warehouse))


def _diff_latest_snapshots(spark: SparkSession, warehouse: str) -> DataFrame:
    return PRODUCT_COMPARISON.diff(*_load_latest_snapshot_pair(spark, warehouse))


def _export_snapshots(spark: SparkSession, warehouse: str) -> str:
    path = scratch_path(spark, "snapshots")
    snapshots.export_history(PRODUCT_SNAPSHOTS.load(spark, warehouse), path)
    return path


def snapshot_cdc_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stage the two latest snapshots as CSV, run the CDC job and return the written report."""
    old_path, new_path = deliver_tables(_load_latest_snapshot_pair(spark, warehouse))
    output_path = scratch_path(spark, "changes")
    return snapshots.run(
        spark, old_path, new_path, output_path, dialect=ROUND_TRIP_DIALECT
    )["cdc_report"]


def nightly_cdc_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the nightly job on a CSV export of each snapshot and return the stored run summaries."""
    export_root = _export_snapshots(spark, warehouse)
    output_path = scratch_path(spark, "nightly")
    for date in collect_distinct_dates(
        PRODUCT_SNAPSHOTS.load(spark, warehouse), SNAPSHOT_DATE_COLUMN
    ):
        nightly.run(
            spark,
            date_partition_path(export_root, SNAPSHOT_DATE_COLUMN, date),
            date,
            output_path,
            dialect=ROUND_TRIP_DIALECT,
        )
    return Store(spark, output_path).read(nightly.RUN_SUMMARIES)


def cdc_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the row counts of the two latest snapshots and the change counts by type."""
    return count_changes(_diff_latest_snapshots(spark, warehouse))


def cdc_by_category(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the latest changes per category, pivoted by change type."""
    return snapshots.count_changes_by_category(
        snapshots.build_change_report(_diff_latest_snapshots(spark, warehouse))
    )


def cdc_column_frequency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count how many of the latest updates changed each column."""
    return snapshots.count_changes_by_column(
        snapshots.build_change_report(_diff_latest_snapshots(spark, warehouse))
    )


def cdc_mean_price_crosstab(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute mean prices by category and change type for the latest diff."""
    return snapshots.compute_mean_prices(_diff_latest_snapshots(spark, warehouse))


def cdc_stock_alert(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the latest stock changes with a low-stock flag."""
    return snapshots.get_stock_changes(_diff_latest_snapshots(spark, warehouse))


def cdc_fingerprint_diff(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect the latest changes by comparing row hashes first."""
    return PRODUCT_COMPARISON.diff_by_fingerprint(
        *_load_latest_snapshot_pair(spark, warehouse)
    ).select(
        "product_id",
        "change_type",
        PRODUCT_COMPARISON.changed_columns().alias("changed_columns"),
        "old_fingerprint",
        "new_fingerprint",
    )


def snapshots_side_by_side(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the integer and status columns of the two latest snapshots, side by side."""
    return reshape.select_columns(
        full_outer_join(
            *_load_latest_snapshot_pair(spark, warehouse), PRODUCT_COMPARISON.keys
        ),
        reshape.columns_named("product_id", "origin"),
        reshape.columns_of_type(IntegralType),
        reshape.columns_matching("^status"),
    )


def cdc_backfill(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill the change report for every snapshot date and return a summary per date."""
    snapshot_history = PRODUCT_SNAPSHOTS.load(spark, warehouse)
    return history.backfill_change_reports(
        snapshot_history, scratch_path(spark, "backfill")
    )["summary"]


def cdc_price_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write and return the audit log of price changes between consecutive snapshots."""
    snapshot_history = PRODUCT_SNAPSHOTS.load(spark, warehouse)
    return history.audit_prices(snapshot_history, scratch_path(spark, "audit"))[
        "price_audit"
    ]


def product_version_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one row per product version with its validity period (SCD Type 2)."""
    return history.versions(PRODUCT_SNAPSHOTS.load(spark, warehouse))


def cdc_timestamp_blind_spots(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the changes an incremental extract on ``updated_at`` would miss."""
    return history.find_changes_missed_by_timestamp(
        PRODUCT_SNAPSHOTS.load(spark, warehouse)
    )


def cdc_incremental_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply the changes from every snapshot and return the stored product table."""
    snapshot_history = PRODUCT_SNAPSHOTS.load(spark, warehouse)
    return loads.load_changes(snapshot_history, scratch_path(spark, "products"))[
        "products"
    ]


def cdc_since_timestamp(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the rows extracted incrementally from each snapshot using a high-water mark."""
    snapshot_history = PRODUCT_SNAPSHOTS.load(spark, warehouse)
    return loads.extract_updates(snapshot_history, scratch_path(spark, "extracts"))[
        "extracts"
    ]


def cdc_changelog_replay(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild the current products by replaying the change log onto the earliest snapshot."""
    change_log = PRODUCT_CHANGE_LOG.load(spark, warehouse)
    return replica.rebuild_replica(PRODUCT_SNAPSHOTS.load(spark, warehouse), change_log)


def changelog_snapshot_reconcile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the products that differ between the replayed change log and the latest snapshot."""
    change_log = PRODUCT_CHANGE_LOG.load(spark, warehouse)
    return replica.detect_drift(PRODUCT_SNAPSHOTS.load(spark, warehouse), change_log)


def snapshot_csv_round_trip(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export all snapshots as date-partitioned CSV and read them back."""
    return snapshots.read_history(spark, _export_snapshots(spark, warehouse))


def sql_over_snapshot_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate expensive products by date and category using SQL over the exported files."""
    sources = {
        "exported_snapshots": f"csv[product_snapshots]:{_export_snapshots(spark, warehouse)}"
    }
    return run_sql(spark, EXPENSIVE_PRODUCTS, sources, ROUND_TRIP_DIALECT)


def custom_row_rule(spark: SparkSession, warehouse: str) -> DataFrame:
    """Classify and label every snapshot row with a Python UDF."""

    def label_product(name: str | None, price: int | None) -> tuple[str, str | None]:
        price_class = "high" if price is not None and price > HIGH_PRICE else "regular"
        return price_class, (
            None if name is None or price is None else f"{name}({price})"
        )

    labels = apply_row_udf(
        label_product, ["product_name", "price"], "price_class STRING, summary STRING"
    )
    products = PRODUCT_SNAPSHOTS.load(spark, warehouse).withColumn("described", labels)
    return products.select("product_id", SNAPSHOT_DATE_COLUMN, "described.*")
