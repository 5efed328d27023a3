"""Store product snapshots and report the changes between two of them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, coalesce, col, desc, rank

from siftmill.functions.base import null_as_false
from siftmill.functions.times import is_in_dates
from siftmill.operators import changes, crosstabs
from siftmill.operators.changes import (
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    SnapshotComparator,
)
from siftmill.operators.quality import require_unique
from siftmill.plans.dates import collect_distinct_dates
from siftmill.plans.results import JobResult, finish
from siftmill.sources.delimited import EMPTY_IS_NULL, Dialect, read_csv
from siftmill.sources.outputs import publish, overwrite_date_partitions
from siftmill.sources.tables import PRODUCT_SNAPSHOTS
from siftmill.workspace import materialize

SNAPSHOT_DATE_COLUMN = "snapshot_date"
PRODUCT_COMPARISON = SnapshotComparator(
    keys=("product_id",),
    values=("product_name", "category", "price", "stock", "status", "updated_at"),
)
LOW_STOCK_THRESHOLD = 10


def export_history(history: DataFrame, path: str) -> None:
    """Write CSV partitioned by snapshot date, overwriting only the partitions in ``history``."""
    overwrite_date_partitions(history, path, SNAPSHOT_DATE_COLUMN)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read exported snapshots with their schema. Date filters benefit from partition pruning."""
    return read_csv(
        spark, path, PRODUCT_SNAPSHOTS, replace(EMPTY_IS_NULL, loose_lines=False)
    )


def get_latest_snapshot_pair(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the previous snapshot (empty if there is none) and the latest snapshot."""
    dates = collect_distinct_dates(history, SNAPSHOT_DATE_COLUMN)
    previous, latest = (
        history.filter(is_in_dates(SNAPSHOT_DATE_COLUMN, date_slice)).drop(
            SNAPSHOT_DATE_COLUMN
        )
        for date_slice in (dates[-2:-1], dates[-1:])
    )
    return previous, latest


def _change_type_column_names(suffix: str) -> dict[str, str]:
    return {
        change_type: f"{change_type.lower()}_{suffix}"
        for change_type in (DELETE, INSERT, UNCHANGED, UPDATE)
    }


def _with_category(diff: DataFrame) -> DataFrame:
    return diff.withColumn("category", coalesce("category_new", "category_old"))


def build_change_report(diff: DataFrame) -> DataFrame:
    """Describe each product's change, with its new category (falling back to the old one)."""
    return PRODUCT_COMPARISON.report(_with_category(diff), "category")


def count_changes_by_category(report: DataFrame) -> DataFrame:
    """Count products by category and change type."""
    return crosstabs.pivot_counts(
        report, "category", "change_type", _change_type_column_names("count")
    )


def compute_mean_prices(diff: DataFrame) -> DataFrame:
    """Average the new price (falling back to the old one) by category and change type."""
    price = coalesce("price_new", "price_old")
    return crosstabs.pivot_values(
        _with_category(diff),
        "category",
        "change_type",
        _change_type_column_names("price"),
        price,
        avg,
    )


def count_changes_by_column(report: DataFrame) -> DataFrame:
    """Count the updates to each column and rank the columns by descending frequency."""
    updates = report.filter(col("change_type") == UPDATE)
    counts = crosstabs.count_listed_names(
        updates, "changed_columns", "column_name", "change_count"
    )
    rank_window = Window.orderBy(
        desc("change_count")
    )  # Unpartitioned, but at most six rows.
    return counts.withColumn("frequency_rank", rank().over(rank_window))


def get_price_changes(diff: DataFrame, *extra_columns: str) -> DataFrame:
    """Return products whose price changed, with both prices and the source-reported update date."""
    return changes.filter_updates(diff, "price").select(
        "product_id",
        *extra_columns,
        col("price_old").alias("old_price"),
        col("price_new").alias("new_price"),
        col("updated_at_new").alias("updated_at"),
    )


def get_stock_changes(
    diff: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return products whose stock changed, flagging those now at or below ``threshold``."""
    return changes.filter_updates(diff, "stock").select(
        "product_id",
        col("product_name_new").alias("product_name"),
        col("stock_old").alias("old_stock"),
        col("stock_new").alias("new_stock"),
        null_as_false(col("stock_new") <= threshold).alias("low_stock"),
    )


def run(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    output_path: str,
    check_keys: bool = False,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Compare two CSV snapshots and write ``cdc_report`` plus three summaries.

    The job fails before writing if a snapshot is missing or unreadable, since every product
    would otherwise appear to be deleted. With ``check_keys``, it also fails before writing if
    a snapshot has duplicate product IDs.
    """
    source_paths = old_path, new_path
    snapshots = [
        read_csv(spark, path, PRODUCT_SNAPSHOTS, dialect, needs_header=True)
        for path in source_paths
    ]
    if check_keys:
        snapshots = [
            require_unique(snapshot, PRODUCT_COMPARISON.keys) for snapshot in snapshots
        ]
    report = materialize(build_change_report(PRODUCT_COMPARISON.diff(*snapshots)))
    results = {
        "cdc_report": report.drop("category"),
        "cdc_summary": changes.count_changes(report),
        "cdc_by_category": count_changes_by_category(report),
        "cdc_column_frequency": count_changes_by_column(report),
    }
    outputs = publish(results, output_path)
    return finish(
        "snapshot comparison", outputs, **outputs["cdc_summary"].first().asDict()
    )
