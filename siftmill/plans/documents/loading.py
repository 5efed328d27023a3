"""Load order documents into three tables and verify the load with two sales reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from siftmill.operators.ordering import with_rank
from siftmill.plans.documents import normalise
from siftmill.plans.results import JobResult, finish, log
from siftmill.sources.outputs import (
    publish,
    publish_with_counts,
    register_tables,
    write_table,
)
from siftmill.workspace import materialize


def _filter_completed(orders: DataFrame) -> DataFrame:
    return orders.filter(col("status") == "completed")


def compute_order_amounts(items: DataFrame) -> DataFrame:
    """Compute each order's item count and amount (null if no item has both quantity and price)."""
    return items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum(col("quantity") * col("price")).alias("total_amount"),
    )


def customer_spend(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Sum completed order amounts per customer, grouping orders without a customer into one row.

    Inputs are pre-aggregated so that every join is one-to-one.
    """
    spend = (
        _filter_completed(orders)
        .join(compute_order_amounts(items), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("total_amount"))
    )
    return spend.join(customers, "customer_id", "left").select(
        "customer_id", "name", "total_amount"
    )


def rank_best_sellers(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank products, grouped by ID and name, by the quantity sold in completed orders."""
    sold_items = items.join(_filter_completed(orders), "order_id", "semi")
    quantities = sold_items.groupBy("product_id", "product_name").agg(
        F.sum("quantity").alias("total_quantity")
    )
    return with_rank(quantities, "total_quantity", "quantity_rank")


def run(
    documents: DataFrame, output_path: str, database: str | None = None
) -> JobResult:
    """Rebuild the ``customers``, ``orders`` and ``order_items`` tables and their sales reports.

    Corrupt documents are quarantined in a separate table. If ``database`` is set, the tables
    are also registered in the Spark catalog.
    """
    parsed = materialize(normalise.parse_documents(documents))
    loadable_orders = normalise.get_loadable_orders(parsed)
    results = {
        "customers": normalise.build_customer_table(loadable_orders),
        "orders": normalise.build_order_table(loadable_orders),
        "order_items": normalise.build_item_table(loadable_orders),
        "unreadable_documents": normalise.get_corrupt_documents(parsed),
    }
    tables, row_counts = publish_with_counts(results, output_path, write_table)
    if database:
        register_tables(tables, output_path, database)
    if row_counts["unreadable_documents_rows"]:
        log.warning(
            "%d documents could not be read", row_counts["unreadable_documents_rows"]
        )

    orders = tables["orders"]
    items = tables["order_items"]
    reports = {
        "customer_spend": customer_spend(tables["customers"], orders, items),
        "product_ranking": rank_best_sellers(orders, items).orderBy(
            "quantity_rank", "product_id", "product_name"
        ),
    }
    return finish(
        "order documents", {**tables, **publish(reports, output_path)}, **row_counts
    )
