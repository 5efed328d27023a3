"""Reports that join cleaned online orders to the product master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from siftmill.operators.joins import equi_join
from siftmill.plans.orders.cleaning import COMPLETED
from siftmill.plans.orders.rollup import order_revenue


def compare_to_list_prices(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each order's unit price to the same-day list price, dropping unmatched orders."""
    order_prices = orders.select(
        "order_id",
        "product_id",
        col("order_date").cast("date").alias("snapshot_date"),
        "unit_price",
    )
    list_prices = history.select(
        "product_id", "snapshot_date", col("price").alias("list_price")
    )
    joined = equi_join(
        order_prices, list_prices, ["product_id", "snapshot_date"], "inner"
    )
    price_gap = col("unit_price") - col("list_price")
    return joined.withColumn("price_gap", price_gap.cast("double"))


def compute_sell_through(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate completed orders, units and revenue per catalogue product, with zeros if unsold."""
    sales = (
        orders.filter(col("status") == COMPLETED)
        .groupBy("product_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(order_revenue()).cast("double").alias("total_revenue"),
        )
    )
    metric_columns = sales.columns[1:]
    catalogue_sales = sales.join(catalogue, "product_id", "right").fillna(
        0, metric_columns
    )
    return catalogue_sales.select("product_id", "category", "stock", *metric_columns)


def find_unlisted_products(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Return ordered products absent from all snapshots, with order counts and feed date ranges."""
    ordered_products = orders.groupBy("product_id").agg(
        count("*").alias("order_count"),
        F.min("feed_date").alias("first_feed_date"),
        F.max("feed_date").alias("last_feed_date"),
    )
    return ordered_products.join(
        history.select("product_id").distinct(), "product_id", "anti"
    )
