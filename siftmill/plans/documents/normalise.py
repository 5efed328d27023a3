"""Normalise order documents into customer, order and item tables.

Orders are sequenced by ``doc_no``, then by position within the document. Customer details and
order headers are deduplicated to the latest version; items are appended for every occurrence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, when

from siftmill.operators.dedup import keep_last
from siftmill.operators.nested import with_parsed_json
from siftmill.operators.ordering import with_row_numbers
from siftmill.operators.reshape import union_by_name

DOCUMENT_SCHEMA = """orders ARRAY<STRUCT<
    order_id: STRING,
    customer: STRUCT<id: STRING, name: STRING, email: STRING>,
    items: ARRAY<STRUCT<product_id: STRING, name: STRING, quantity: BIGINT, price: BIGINT>>,
    order_date: STRING,
    status: STRING>>"""

SEQUENCE_COLUMNS = ("doc_no", "order_place")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document into ``orders``, keeping the raw text in ``unreadable_body`` on failure."""
    parsed = with_parsed_json(documents, "body", DOCUMENT_SCHEMA, "document")
    is_valid = col("document").isNotNull()
    corrupt_body = when(~is_valid, coalesce("body", lit("")))
    return parsed.select(
        "doc_no", "document.orders", corrupt_body.alias("unreadable_body")
    )


def get_corrupt_documents(parsed: DataFrame) -> DataFrame:
    """Return the documents that failed to parse, with their raw bodies."""
    return parsed.select("doc_no", col("unreadable_body").alias("body")).dropna(
        subset=["body"]
    )


def explode_orders(parsed: DataFrame) -> DataFrame:
    """Explode valid documents into one row per order entry, with its sequence columns."""
    exploded = parsed.select(
        "doc_no", posexplode("orders").alias("order_place", "order")
    )
    return exploded.select(*SEQUENCE_COLUMNS, "order.*")


def get_loadable_orders(parsed: DataFrame) -> DataFrame:
    """Return the exploded orders that have a non-null ``order_id``."""
    return explode_orders(parsed).dropna(subset=["order_id"])


def find_load_issues(parsed: DataFrame) -> DataFrame:
    """Report corrupt documents, orders without an ID and duplicate orders.

    The load skips the first two and double-counts the items of duplicates. Each duplicate order
    is reported once, under the last document that contains it.
    """
    order_ids = explode_orders(parsed).select("doc_no", "order_id")
    count = F.count("*").alias("occurrences")
    order_counts = (
        order_ids.dropna()
        .groupBy("order_id")
        .agg(F.max("doc_no").alias("doc_no"), count)
    )
    issues_by_type = {
        "unreadable_document": get_corrupt_documents(parsed).withColumn(
            "occurrences", lit(1)
        ),
        "missing_order_id": order_ids.filter(col("order_id").isNull())
        .groupBy("doc_no")
        .agg(count),
        "repeated_order_id": order_counts.filter(col("occurrences") > 1),
    }
    issues = union_by_name(
        df.withColumn("issue_type", lit(issue_type))
        for issue_type, df in issues_by_type.items()
    )
    return issues.select("issue_type", "doc_no", "order_id", "occurrences")


def extract_customer_versions(orders: DataFrame) -> DataFrame:
    """Extract the customer details from each order occurrence that has a customer ID."""
    customer_columns = (
        col("customer.id").alias("customer_id"),
        "customer.name",
        "customer.email",
    )
    return orders.select(*customer_columns, *SEQUENCE_COLUMNS).dropna(
        subset=["customer_id"]
    )


def extract_header_versions(orders: DataFrame) -> DataFrame:
    """Extract the order header from each order occurrence."""
    customer_id = col("customer.id").alias("customer_id")
    return orders.select(
        "order_id", customer_id, "order_date", "status", *SEQUENCE_COLUMNS
    )


def explode_items(orders: DataFrame) -> DataFrame:
    """Explode all order occurrences into one row per item, with its load order position."""
    exploded = orders.select(
        "order_id", *SEQUENCE_COLUMNS, posexplode("items").alias("item_place", "item")
    )
    items = exploded.select("order_id", "item.*", *SEQUENCE_COLUMNS, "item_place")
    return items.withColumnRenamed("name", "product_name")


def build_customer_table(orders: DataFrame) -> DataFrame:
    """Return the latest record for each customer, even if its fields are null."""
    return keep_last(
        extract_customer_versions(orders), ["customer_id"], SEQUENCE_COLUMNS
    ).drop(*SEQUENCE_COLUMNS)


def build_order_table(orders: DataFrame) -> DataFrame:
    """Return one header per order, taking all columns from its latest occurrence."""
    return keep_last(
        extract_header_versions(orders), ["order_id"], SEQUENCE_COLUMNS
    ).drop(*SEQUENCE_COLUMNS)


def build_item_table(orders: DataFrame) -> DataFrame:
    """Return all items with a sequential, 1-based ``id`` assigned in load order."""
    numbered = with_row_numbers(
        explode_items(orders), [*SEQUENCE_COLUMNS, "item_place"], "id"
    )
    return numbered.select(
        "id", "order_id", "product_id", "product_name", "quantity", "price"
    )
