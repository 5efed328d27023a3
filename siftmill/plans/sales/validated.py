"""Strict loading: reject an entire upload if it violates the data contract."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from siftmill.functions.numbers import parse_number, parse_whole_part, stable_sum
from siftmill.functions.text import is_filled, full_match
from siftmill.functions.times import parse_time
from siftmill.operators import quality
from siftmill.operators.dedup import keep_first
from siftmill.operators.quality import Rule
from siftmill.plans.results import JobResult, finish, log
from siftmill.sources.delimited import Dialect, read_csv
from siftmill.sources.outputs import publish_with_counts
from siftmill.sources.tables import SALES_RAW
from siftmill.workspace import materialize_as_table

# The data contract for uploads: schema, allowed categories and order id format.
UPLOADS = replace(SALES_RAW, optional=("batch_id", "product_name"))
CATEGORIES = ("Electronics", "Clothing", "Food", "Books")
ORDER_ID_PATTERN = "ORD-[0-9]{8}"


def contract_rules() -> list[Rule]:
    """Return the validation rules for an upload, in reporting order."""
    return [
        Rule("category", col("category").isin(*CATEGORIES)),
        Rule("order_id", full_match("order_id", ORDER_ID_PATTERN)),
    ]


def find_violations(uploads: DataFrame) -> DataFrame:
    """Return the first failed check of each rejected batch, with the invalid values."""
    quality.require_columns(
        uploads.columns, ["batch_id", *UPLOADS.required], UPLOADS.name
    )
    return quality.find_batch_violations(uploads, "batch_id", contract_rules())


def get_accepted_lines(
    uploads: DataFrame, violations: DataFrame | None = None
) -> DataFrame:
    """Return the parsed first line of each order in the accepted batches, if it is valid.

    Deduplication runs before row validation, so an order whose first line is invalid is dropped
    rather than replaced by a later duplicate. Pass the result of ``find_violations`` as
    ``violations`` to save a scan. An otherwise valid line whose quantity overflows 64 bits
    fails the job.
    """
    if violations is None:
        violations = uploads.filter(quality.fails(contract_rules()))
    accepted_uploads = quality.drop_failed_batches(uploads, "batch_id", violations)
    parsed_lines = keep_first(accepted_uploads, ["order_id"], ["line_no"]).select(
        "order_id",
        "line_no",
        "product_id",
        "category",
        "quantity",
        parse_number("unit_price").alias("unit_price"),
        parse_time("order_date").alias("order_date"),
        "customer_id",
    )
    integer_quantity = parse_whole_part("quantity")
    line_rules = [
        Rule("quantity", coalesce(integer_quantity, parse_number("quantity")) >= 1),
        Rule("unit_price", col("unit_price") > 0),
        Rule("order_date", col("order_date").isNotNull()),
        Rule("product_id", is_filled("product_id")),
        Rule("customer_id", is_filled("customer_id")),
    ]
    overflow_error = raise_error(
        format_string("quantity %s does not fit 64 bits", "quantity")
    )
    valid_lines = parsed_lines.filter(quality.passes_rules(line_rules))
    return valid_lines.withColumn(
        "quantity", coalesce(integer_quantity, overflow_error)
    )


def compute_category_sales(lines: DataFrame) -> DataFrame:
    """Sum quantity and amount per category and order date, including the time of day."""
    return lines.groupBy("category", "order_date").agg(
        F.sum("quantity").alias("total_quantity"),
        stable_sum(col("quantity") * col("unit_price")).alias("total_amount"),
    )


def run(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    stop_on_violation: bool = False,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Write ``sales_summary`` from the accepted uploads and list the rest in ``rejected_batches``.

    Files without a ``batch_id`` form one batch. With ``stop_on_violation``, a contract violation
    raises ``RuleViolationError`` before anything is written.
    """
    uploads = materialize_as_table(read_csv(spark, source_path, UPLOADS, dialect))
    if stop_on_violation:
        quality.require_rules(uploads, contract_rules())
    violations = find_violations(uploads)
    results = {
        "sales_summary": compute_category_sales(
            get_accepted_lines(uploads, violations)
        ),
        "rejected_batches": violations,
    }
    outputs, row_counts = publish_with_counts(results, output_path)
    if row_counts["rejected_batches_rows"]:
        log.warning(
            "uploads were rejected; %s/rejected_batches names them and says why",
            output_path,
        )
    return finish("validated sales", outputs, **row_counts)
