"""Combine the online order feed, store sales and web order documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from siftmill.functions.numbers import parse_number
from siftmill.functions.text import is_filled
from siftmill.operators.reshape import flag_set_membership, union_by_name
from siftmill.plans.documents import normalise

LINE_COLUMNS = (
    "channel",
    "source_no",
    "order_id",
    "customer_id",
    "order_date",
    "product_id",
    "product_name",
    "category",
    "region",
    "quantity",
    "unit_price",
)


def segment_customers_by_channel(feed: DataFrame, store_sales: DataFrame) -> DataFrame:
    """Assign each customer to ``either`` plus one of ``online_only``, ``stores_only`` or ``both``."""
    online_customers, store_customers = (
        df.select("customer_id").filter(is_filled("customer_id"))
        for df in (feed, store_sales)
    )
    segment = (
        when(~col("in_right"), "online_only")
        .when(~col("in_left"), "stores_only")
        .otherwise("both")
    )
    set_names = explode(array(segment, lit("either")))
    return flag_set_membership(online_customers, store_customers).select(
        set_names.alias("set_name"), "customer_id"
    )


def union_order_lines(
    feed: DataFrame, store_sales: DataFrame, documents: DataFrame
) -> DataFrame:
    """Union the unvalidated order lines of all three channels, filling missing columns with null."""
    numeric_columns = "quantity", "unit_price"
    web_lines = (
        normalise.explode_orders(normalise.parse_documents(documents))
        .withColumn("item", explode("items"))
        .select(
            col("doc_no").alias("line_no"),
            "order_id",
            col("customer.id").alias("customer_id"),
            "order_date",
            "item.product_id",
            col("item.name").alias("product_name"),
            col("item.quantity").cast("double").alias("quantity"),
            col("item.price").cast("double").alias("unit_price"),
        )
    )
    channels = {
        "feed": feed.withColumns(
            {name: col(name).cast("double") for name in numeric_columns}
        ),
        "stores": store_sales.withColumns(
            {name: parse_number(name) for name in numeric_columns}
        ),
        "documents": web_lines,
    }
    order_lines = union_by_name(
        df.withColumn("channel", lit(name)) for name, df in channels.items()
    )
    return order_lines.withColumnRenamed("line_no", "source_no").select(*LINE_COLUMNS)
