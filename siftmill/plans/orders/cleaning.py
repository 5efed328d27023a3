"""Validation rules and deduplication for the order feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from siftmill.functions.text import is_filled
from siftmill.functions.times import parse_time
from siftmill.operators.dedup import keep_first, deduplicate_with_counts
from siftmill.operators.quality import Rule, fails, passes_rules, quarantine
from siftmill.plans.results import JobResult, finish
from siftmill.sources.outputs import publish, write_table

COMPLETED = "completed"
CANCELLED = "cancelled"
RETURNED = "returned"

# Order columns retained in downstream tables.
ORDER_DETAIL_COLUMNS = (
    "order_id",
    "line_no",
    "customer_id",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
    "status",
)


def order_rules() -> list[Rule]:
    """Return the row-level validation rules. A null price is valid but contributes no revenue."""
    price = col("unit_price")
    return [
        Rule("quantity", col("quantity") > 0),
        Rule("unit_price", price.isNull() | (price >= 0)),
        Rule("order_date", parse_time("order_date").isNotNull()),
        Rule("customer_id", is_filled("customer_id")),
        Rule("product_id", is_filled("product_id")),
    ]


def valid_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, including duplicates, with ``order_date`` parsed."""
    return feed.filter(passes_rules(order_rules())).withColumn(
        "order_date", col("order_date").try_cast("timestamp_ntz")
    )


def clean_orders(feed: DataFrame) -> DataFrame:
    """Keep the first valid row for each order, even if an invalid version arrived earlier."""
    return keep_first(valid_rows(feed), ["order_id"], ["line_no"])


def tally_orders(
    feed: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` of the cleaned orders, with counts that reconcile to the input rows.

    ``copies`` is the number of valid rows for each order. Invalid rows are collapsed into one
    extra row, where ``is_valid`` is false and ``columns`` should be ignored. If ``per`` is given,
    orders are deduplicated only within those groups.

    Counts are held in a column rather than in accumulators, so task retries cannot inflate them.
    """
    flagged_rows = feed.withColumn("is_valid", ~fails(order_rules())).withColumns(
        {
            "order_id": when(col("is_valid"), col("order_id")),
            "order_date": when(
                col("is_valid"), col("order_date").try_cast("timestamp_ntz")
            ),
        }
    )
    return deduplicate_with_counts(
        flagged_rows, ["order_id", "is_valid", *per], ["line_no"], columns
    )


def with_default_counts(orders: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``copies`` to already cleaned orders to match ``tally_orders``."""
    return orders.withColumns({"is_valid": lit(True), "copies": lit(1)})


def run_quarantine(feed: DataFrame, output_path: str) -> JobResult:
    """Write ``valid_rows`` and ``quarantined_rows``, and count the violations of each rule."""
    rules = order_rules()
    tables = {
        "valid_rows": feed.filter(passes_rules(rules)),
        "quarantined_rows": quarantine(feed, rules),
    }
    outputs = publish(tables, output_path, write_table)
    violation_exprs = [
        count_if(rule.is_broken).alias(f"broke_{rule.column}") for rule in rules
    ]
    counts = (
        outputs["quarantined_rows"]
        .agg(count("*").alias("quarantined"), *violation_exprs)
        .first()
    )
    return finish("order quarantine", outputs, **counts.asDict())
