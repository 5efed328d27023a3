"""DuckDB batch reference queries for validating the final results of the streaming jobs."""

from siftmill.plans.applog.check_sql import ERROR_PERCENT, ERROR_COUNT, PARSED_LINES
from siftmill.plans.catalogue.check_sql import CDC_COLUMNS_SQL
from siftmill.plans.documents.check_sql import DOCUMENT_CTES
from siftmill.plans.orders.check_sql import ORDER_CTES, SALES_AGGREGATES

ACCEPTED_ORDERS = f"""WITH {ORDER_CTES}
SELECT order_id, line_no, customer_id, order_date, product_id, quantity, unit_price, status
FROM clean"""

RUNNING_TOTALS = f"""WITH {ORDER_CTES},
labelled AS (
    SELECT *, status = 'completed' AS is_sold, unnest(['category', 'region', 'hour']) AS dimension,
        unnest([category, region, strftime(order_date, '%H')]) AS dimension_value
    FROM clean)
SELECT dimension, dimension_value, count(*) AS total_all,
    count(*) FILTER (status = 'cancelled') AS cancelled, count(*) FILTER (is_sold) AS total_orders,
    CAST(coalesce(sum(quantity) FILTER (is_sold), 0) AS BIGINT) AS total_quantity,
    CAST(coalesce(sum(revenue) FILTER (is_sold), 0) AS DOUBLE) AS total_revenue
FROM labelled WHERE dimension_value IS NOT NULL GROUP BY dimension, dimension_value"""

HOURLY_SALES = f"""WITH {ORDER_CTES}
SELECT date_trunc('hour', order_date) AS hour_start, category, {SALES_AGGREGATES}
FROM sold WHERE category IS NOT NULL GROUP BY 1, 2"""

ERROR_WINDOWS = f"""
SELECT date_trunc('minute', logged_at) AS window_start, count(*) AS request_count,
    {ERROR_COUNT} AS error_count, {ERROR_PERCENT} AS error_rate, error_rate > 50 AS is_alert
FROM ({PARSED_LINES}) GROUP BY 1"""

REPLICA = f"""
SELECT product_id, {CDC_COLUMNS_SQL}, change_id AS last_change_id FROM product_change_log
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1
    AND action <> 'DELETE'"""

ORDER_OVERVIEW = f"""WITH {DOCUMENT_CTES}
SELECT order_id, customer_id, name AS customer_name, status, count(id) AS item_count,
    CAST(sum(quantity * price) AS BIGINT) AS total_amount
FROM web_orders LEFT JOIN web_customers USING (customer_id) LEFT JOIN web_items USING (order_id)
GROUP BY order_id, customer_id, name, status"""
