"""DuckDB reference queries for validating the cross-source reports."""

from siftmill.plans.check_sql import is_not_blank_sql, parse_number_sql
from siftmill.plans.documents.check_sql import DOCUMENT_CTES
from siftmill.plans.orders.check_sql import ORDER_CTES, REVENUE

LIST_PRICE_COMPARISON = f"""WITH {ORDER_CTES}
SELECT order_id, o.product_id, snapshot_date, unit_price, price AS list_price,
    CAST(unit_price - price AS DOUBLE) AS price_gap
FROM clean o JOIN product_snapshots p
    ON p.product_id = o.product_id AND snapshot_date = CAST(order_date AS DATE)"""

SELL_THROUGH = f"""WITH {ORDER_CTES}
SELECT product_id, p.category, stock, count(order_id) AS total_orders,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, {REVENUE} AS total_revenue
FROM product_snapshots p LEFT JOIN sold USING (product_id)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)
GROUP BY product_id, p.category, stock"""

UNLISTED_PRODUCTS = f"""WITH {ORDER_CTES}
SELECT product_id, count(*) AS order_count, min(feed_date) AS first_feed_date,
    max(feed_date) AS last_feed_date
FROM clean ANTI JOIN product_snapshots USING (product_id) GROUP BY product_id"""

CUSTOMER_CHANNEL_SEGMENTS = f"""
WITH online AS (SELECT customer_id FROM order_feed WHERE {is_not_blank_sql("customer_id")}),
stores AS (SELECT customer_id FROM sales_raw WHERE {is_not_blank_sql("customer_id")})
SELECT 'online_only' AS set_name, * FROM (FROM online EXCEPT FROM stores)
UNION ALL SELECT 'stores_only', * FROM (FROM stores EXCEPT FROM online)
UNION ALL SELECT 'both', * FROM (FROM online INTERSECT FROM stores)
UNION ALL SELECT 'either', * FROM (FROM online UNION FROM stores)"""

ORDER_LINES = f"""WITH {DOCUMENT_CTES}
SELECT 'feed' AS channel, line_no AS source_no, order_id, customer_id, order_date, product_id,
    NULL AS product_name, category, region, CAST(quantity AS DOUBLE) AS quantity,
    CAST(unit_price AS DOUBLE) AS unit_price
FROM order_feed
UNION ALL
SELECT 'stores', line_no, order_id, customer_id, order_date, product_id, product_name, category,
    NULL, {parse_number_sql("quantity")}, {parse_number_sql("unit_price")}
FROM sales_raw
UNION ALL
SELECT 'documents', doc_no, order_id, i.customer.id, order_date, item.product_id, item.name, NULL,
    NULL, item.quantity, item.price
FROM (SELECT *, unnest(items) AS item
    FROM (SELECT doc_no, unnest(listed, max_depth := 2) FROM readable)) i"""
