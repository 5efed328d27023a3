"""Ingest daily order files with schema drift into a single typed table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract

from siftmill.functions.numbers import total
from siftmill.functions.times import DATE_PATTERN
from siftmill.operators.joins import equi_join
from siftmill.plans.results import JobResult, finish, log
from siftmill.sources import drifting
from siftmill.sources.delimited import EMPTY_IS_NULL, Dialect
from siftmill.sources.outputs import write_table
from siftmill.sources.tables import ORDER_FEED

DAILY_FILES = replace(ORDER_FEED, arrival=None, optional=("payment_method",))


def run(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    dialect: Dialect = EMPTY_IS_NULL,
) -> JobResult:
    """Load CSV files from the date-suffixed daily directories under ``source_path``.

    Columns are mapped using each file's own header. If any file is missing a required column, the
    entire day is rejected with a warning. ``load_report`` records the outcome for every day.
    """
    directory_date = regexp_extract("file", f"({DATE_PATTERN})/[^/]*$", 1).try_cast(
        "date"
    )
    ingested = drifting.ingest(spark, source_path, DAILY_FILES, directory_date, dialect)
    loaded_orders = write_table(ingested.rows, f"{output_path}/orders")
    report = write_table(
        _build_load_report(ingested.deliveries, loaded_orders),
        f"{output_path}/load_report",
    )
    rejected_days = report.filter(~col("accepted")).collect()
    for day in rejected_days:
        log.warning("rejected %s, which lacks %s", day.feed_date, day.missing_columns)
    outputs = {"orders": loaded_orders, "load_report": report}
    return finish("order ingest", outputs, rejected_dates=len(rejected_days))


def _build_load_report(deliveries: DataFrame, loaded_orders: DataFrame) -> DataFrame:
    counts = loaded_orders.groupBy("delivery").agg(
        count("*").alias("rows_loaded"),
        total("quantity").alias("total_quantity"),
        count("payment_method").alias("payment_count"),
    )
    return equi_join(deliveries, counts, ["delivery"], "left", null_safe=True).select(
        col("delivery").alias("feed_date"),
        col("missing_columns").isNull().alias("accepted"),
        "missing_columns",
        *[coalesce(column, lit(0)).alias(column) for column in counts.columns[1:]],
    )
