"""Lenient cleaning: drop invalid sales lines and aggregate the rest by product."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from siftmill.functions.numbers import parse_number, stable_sum
from siftmill.functions.times import parse_time
from siftmill.plans.results import JobResult, finish, log
from siftmill.sources.delimited import Dialect, preview_csv, read_csv, with_line_numbers
from siftmill.sources.outputs import publish
from siftmill.sources.tables import SALES_RAW
from siftmill.workspace import materialize

SALES_LINES = replace(SALES_RAW, optional=("batch_id", "product_id", "category"))


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse lines and keep those with a product name, a valid date and a non-negative quantity.

    Lines are never filtered on price; an unparseable price gives a null ``sales_amount``.
    """
    parsed_lines = raw_lines.select(
        "line_no",
        "order_id",
        "product_name",
        parse_number("quantity").alias("quantity"),
        parse_number("unit_price").alias("unit_price"),
        parse_time("order_date").alias("order_date"),
        "customer_id",
    )
    valid_lines = parsed_lines.filter(
        (col("product_name") != "")
        & col("order_date").isNotNull()
        & (col("quantity") >= 0)
    )
    return valid_lines.withColumn("sales_amount", col("quantity") * col("unit_price"))


def compute_product_totals(lines: DataFrame) -> DataFrame:
    """Sum quantity and sales amount per product name."""
    return lines.groupBy("product_name").agg(
        stable_sum("quantity").alias("total_quantity"),
        coalesce(stable_sum("sales_amount"), lit(0.0)).alias("total_sales_amount"),
    )


def get_first_lines(raw_lines: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` lines in arrival order, to preview the input."""
    return raw_lines.orderBy("line_no").limit(num_rows)


def run(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Log the first lines of a sales CSV, then write ``sales_cleaned`` and ``sales_summary``."""
    raw_lines = with_line_numbers(
        read_csv(spark, source_path, SALES_LINES, dialect), "line_no"
    )
    for row in preview_csv(spark, source_path, dialect):
        log.info("input starts with %s", row.asDict())
    lines = materialize(clean_lines(raw_lines))
    outputs = publish(
        {"sales_cleaned": lines, "sales_summary": compute_product_totals(lines)},
        output_path,
    )
    return finish("sales cleaning", outputs)
