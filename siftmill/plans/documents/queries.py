"""Web order queries over the ``order_documents`` table in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from siftmill.plans.documents import loading, normalise
from siftmill.sources.files import rebalance_small_scan
from siftmill.sources.landing import as_bundles, land
from siftmill.sources.tables import ORDER_DOCUMENTS
from siftmill.sources.text import read_document_bundles
from siftmill.workspace import materialize, scratch_path


def _load_parsed_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    return normalise.parse_documents(
        rebalance_small_scan(ORDER_DOCUMENTS.load(spark, warehouse))
    )


def _load_orders(spark: SparkSession, warehouse: str) -> DataFrame:
    return normalise.get_loadable_orders(_load_parsed_documents(spark, warehouse))


def order_documents_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stage the documents as JSON files, run the load job and return the spend per customer."""
    source_path = land(ORDER_DOCUMENTS.load(spark, warehouse), as_bundles)
    documents = read_document_bundles(spark, source_path)
    return loading.run(documents, scratch_path(spark, "web-orders"))["customer_spend"]


def normalized_customers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the customer table, keeping the latest record for each customer."""
    return normalise.build_customer_table(_load_orders(spark, warehouse))


def normalized_orders(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the order header table, keeping the latest record for each order."""
    return normalise.build_order_table(_load_orders(spark, warehouse))


def normalized_order_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the item table, with consecutive IDs in load order."""
    return normalise.build_item_table(materialize(_load_orders(spark, warehouse)))


def product_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank products by the quantity sold in completed web orders."""
    loadable_orders = materialize(_load_orders(spark, warehouse))
    return loading.rank_best_sellers(
        normalise.build_order_table(loadable_orders),
        normalise.explode_items(loadable_orders),
    )


def order_document_issues(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report corrupt documents, missing order IDs and duplicate orders that double-count items."""
    return normalise.find_load_issues(
        materialize(_load_parsed_documents(spark, warehouse))
    )
