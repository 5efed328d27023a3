"""Cross-source queries over the tables in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from siftmill.plans.catalogue.snapshots import get_latest_snapshot_pair
from siftmill.plans.channels import assortment, combined
from siftmill.plans.orders.cleaning import clean_orders
from siftmill.sources.files import rebalance_small_scan
from siftmill.sources.tables import (
    ORDER_DOCUMENTS,
    ORDER_FEED,
    PRODUCT_SNAPSHOTS,
    SALES_RAW,
)


def orders_with_list_price(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each order's unit price to the product's list price on the order date."""
    orders = clean_orders(ORDER_FEED.load(spark, warehouse))
    return assortment.compare_to_list_prices(
        orders, PRODUCT_SNAPSHOTS.load(spark, warehouse)
    )


def catalogue_sell_through(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return units sold and revenue for every product in the current catalogue."""
    _, catalogue = get_latest_snapshot_pair(PRODUCT_SNAPSHOTS.load(spark, warehouse))
    return assortment.compute_sell_through(
        clean_orders(ORDER_FEED.load(spark, warehouse)), catalogue
    )


def orphan_order_products(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return ordered products that are missing from every product master snapshot."""
    orders = clean_orders(ORDER_FEED.load(spark, warehouse))
    return assortment.find_unlisted_products(
        orders, PRODUCT_SNAPSHOTS.load(spark, warehouse)
    )


def customer_channel_sets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Segment customers by channel: online only, stores only, both and either."""
    feed = ORDER_FEED.load(spark, warehouse)
    return combined.segment_customers_by_channel(feed, SALES_RAW.load(spark, warehouse))


def all_channel_order_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Union the order lines of all three sales channels into one staging table."""
    feed = ORDER_FEED.load(spark, warehouse)
    store_sales = SALES_RAW.load(spark, warehouse)
    return combined.union_order_lines(
        feed, store_sales, rebalance_small_scan(ORDER_DOCUMENTS.load(spark, warehouse))
    )
