"""DuckDB reference queries for validating the order job results."""

from siftmill.plans.check_sql import (
    is_not_blank_sql,
    divide_half_even_sql,
    parse_timestamp_sql,
)
from siftmill.plans.orders.analysis import CATEGORIES

ORDER_CTES = f"""
checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
        CASE WHEN unit_price < 0 THEN 'unit_price' END,
        CASE WHEN {parse_timestamp_sql("order_date")} IS NULL THEN 'order_date' END,
        CASE WHEN NOT {is_not_blank_sql("customer_id")} THEN 'customer_id' END,
        CASE WHEN NOT {is_not_blank_sql("product_id")} THEN 'product_id' END) AS failed_rules
    FROM order_feed),
valid AS (
    SELECT * EXCLUDE (failed_rules) REPLACE ({parse_timestamp_sql("order_date")} AS order_date),
        quantity * CAST(unit_price AS DECIMAL(19, 2)) AS revenue
    FROM checked WHERE failed_rules = ''),
clean AS (FROM valid QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)),
sold AS (FROM clean WHERE status = 'completed')"""

REVENUE = "CAST(coalesce(sum(revenue), 0) AS DOUBLE)"
SALES_AGGREGATES = f"""count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    {REVENUE} AS total_revenue"""

CLEAN_ORDERS = f"""WITH {ORDER_CTES}
SELECT order_id, * EXCLUDE (order_id, revenue) FROM clean"""

CATEGORY_SUMMARY = f"""WITH {ORDER_CTES}
SELECT category, {SALES_AGGREGATES}, {REVENUE} / count(*) AS avg_order_value
FROM sold WHERE category IS NOT NULL GROUP BY category"""

REGION_SUMMARY = f"""WITH {ORDER_CTES},
best AS (
    SELECT region, category FROM sold WHERE category IS NOT NULL GROUP BY region, category
    QUALIFY row_number() OVER (
        PARTITION BY region ORDER BY coalesce(sum(revenue), 0) DESC, category) = 1),
regions AS (
    SELECT region, count(*) FILTER (status = 'completed') AS total_orders,
        coalesce(sum(revenue) FILTER (status = 'completed'), 0) AS revenue,
        count(*) AS total_all, count(*) FILTER (status = 'cancelled') AS cancelled
    FROM clean WHERE region IS NOT NULL GROUP BY region)
SELECT region, total_orders, CAST(revenue AS DOUBLE) AS total_revenue, category AS top_category,
    total_all, cancelled, {divide_half_even_sql("cancelled", "total_all", 4)} AS cancelled_rate
FROM regions LEFT JOIN best USING (region)"""

HOURLY_SUMMARY = f"""WITH {ORDER_CTES}
SELECT CAST(hour(order_date) AS INT) AS hour, count(*) AS total_orders, {REVENUE} AS total_revenue,
    CAST(count(*) = max(count(*)) OVER () AS INT) AS peak_flag
FROM sold GROUP BY 1"""

RUN_COUNTS = f"""WITH {ORDER_CTES},
marked AS (SELECT *, line_no IN (SELECT line_no FROM clean) AS kept FROM checked)
SELECT feed_date, count(*) AS rows_in, count(*) FILTER (failed_rules <> '') AS invalid_rows,
    count(*) FILTER (failed_rules = '' AND NOT kept) AS duplicate_rows,
    count(*) FILTER (kept) AS kept_rows
FROM marked GROUP BY feed_date"""

_COMPARED_COLUMNS = (
    "customer_id order_date product_id category quantity unit_price region payment_method status"
).split()
_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)"
    for column in _COMPARED_COLUMNS
)

DUPLICATE_CONFLICTS = f"""WITH {ORDER_CTES}
SELECT order_id, count(*) AS copies, min(line_no) AS kept_line_no, max(line_no) AS last_line_no,
    concat_ws(',', {_CONFLICTING_COLUMN_EXPRS}) AS differing_columns
FROM valid GROUP BY order_id HAVING differing_columns <> ''"""

QUARANTINED_ROWS = f"""WITH {ORDER_CTES}
SELECT line_no, feed_date, order_id, quantity, unit_price, order_date, customer_id, product_id,
    failed_rules
FROM checked WHERE failed_rules <> ''"""

INVALID_RATES = f"""WITH {ORDER_CTES}
SELECT feed_date, count(*) AS rows_in, count(*) FILTER (failed_rules <> '') AS invalid_rows,
    invalid_rows / rows_in AS invalid_rate,
    CASE WHEN invalid_rows * 10 > rows_in THEN 'CRITICAL'
        WHEN invalid_rows * 20 > rows_in THEN 'WARNING' ELSE 'OK' END AS severity
FROM checked GROUP BY feed_date"""

VOLUME_ALERTS = f"""WITH {ORDER_CTES},
calendar AS (
    SELECT CAST(unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY)) AS DATE)
        AS feed_date
    FROM order_feed),
days AS (
    SELECT feed_date, count(DISTINCT order_id) AS order_count,
        lag(count(DISTINCT order_id)) OVER (ORDER BY feed_date) AS previous_count
    FROM calendar LEFT JOIN valid USING (feed_date) GROUP BY feed_date)
SELECT *, (order_count - previous_count) / nullif(previous_count, 0) AS change_rate,
    coalesce(previous_count > 0 AND order_count * 10 <= previous_count * 7, false) AS is_alert
FROM days"""

_TEXT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "product_id",
    "category",
    "region",
    "payment_method",
    "status",
)


def _column_profile_sql(column: str, is_text: bool) -> str:
    is_blank_expr = (
        f"{column} IS NOT NULL AND NOT {is_not_blank_sql(column)}"
        if is_text
        else "false"
    )
    numeric_expr = f"CAST({'NULL' if is_text else column} AS DOUBLE)"
    return f"""
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
    count(*) FILTER ({is_blank_expr}) AS blank_count, count(DISTINCT {column}) AS distinct_count,
    min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
FROM order_feed"""


FEED_PROFILE = " UNION ALL ".join(
    _column_profile_sql(column, column in _TEXT_COLUMNS)
    for column in (*_TEXT_COLUMNS, "quantity", "unit_price")
)

ORDERS_WITHOUT_DUPLICATES = """
SELECT order_id, line_no, customer_id, order_date, product_id, quantity, unit_price, status
FROM order_feed QUALIFY count(*) OVER (PARTITION BY order_id) = 1"""

LATEST_PER_CUSTOMER = f"""WITH {ORDER_CTES}
SELECT customer_id, order_id, line_no, order_date, product_id, quantity, unit_price, status
FROM clean
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, line_no DESC) = 1"""

FIRST_AND_LAST_ATTRIBUTES = f"""WITH {ORDER_CTES}
SELECT customer_id, count(*) AS order_count,
    arg_min(region, line_no) AS first_region, arg_max(region, line_no) AS last_region,
    arg_min(payment_method, line_no) AS first_payment_method,
    arg_max(payment_method, line_no) AS last_payment_method
FROM clean GROUP BY customer_id"""

REPEAT_CUSTOMER_ORDERS = f"""WITH {ORDER_CTES}
SELECT order_id, customer_id, order_date, quantity, unit_price, status,
    count(*) OVER (PARTITION BY customer_id) AS customer_orders
FROM clean QUALIFY customer_orders >= 2"""

_PIVOT_COLUMN_TEMPLATE = (
    "CAST(sum(coalesce(revenue, 0)) FILTER (category {}) AS DOUBLE) AS {}"
)
_CATEGORY_PIVOT_COLUMNS = ", ".join(
    _PIVOT_COLUMN_TEMPLATE.format(f"= '{category}'", category)
    for category in CATEGORIES
)

REVENUE_BY_REGION_AND_CATEGORY = f"""WITH {ORDER_CTES}
SELECT region, {_CATEGORY_PIVOT_COLUMNS}, {_PIVOT_COLUMN_TEMPLATE.format(f"NOT IN {CATEGORIES}", "other_categories")}
FROM sold WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY region"""

COUNTS_BY_REGION_AND_STATUS = f"""WITH {ORDER_CTES}
SELECT coalesce(clean.region, 'All') AS region, grouping(clean.region) = 1 AS is_total,
    count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status = 'returned') AS returned,
    count(*) FILTER (status NOT IN ('completed', 'cancelled', 'returned')) AS other_statuses,
    count(*) AS total
FROM clean WHERE clean.region IS NOT NULL AND status IS NOT NULL GROUP BY ROLLUP (clean.region)"""

PAYMENT_STATUS_SHARES = f"""WITH {ORDER_CTES},
cells AS (
    SELECT payment_method, status, count(*) AS n FROM clean
    WHERE payment_method IS NOT NULL AND status IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT payment_method, unnest((SELECT list(DISTINCT status) FROM cells)) AS status
    FROM (SELECT DISTINCT payment_method FROM cells))
SELECT payment_method, status, coalesce(n, 0) AS order_count,
    order_count / sum(n) OVER (PARTITION BY payment_method) AS row_share,
    order_count / sum(n) OVER (PARTITION BY status) AS column_share,
    order_count / sum(n) OVER () AS total_share
FROM grid LEFT JOIN cells USING (payment_method, status)"""

SORTED_EXPORT = f"""WITH {ORDER_CTES}
SELECT row_number() OVER (ORDER BY region NULLS LAST, clean.revenue DESC NULLS LAST, line_no)
        AS sort_position,
    order_id, line_no, region, CAST(clean.revenue AS DOUBLE) AS revenue
FROM clean"""

GATED_REPORTS = f"""WITH {ORDER_CTES},
passing AS (
    SELECT feed_date FROM checked GROUP BY feed_date
    HAVING count(*) FILTER (failed_rules <> '') * 10 <= count(*)),
kept AS (FROM valid QUALIFY line_no = min(line_no) OVER (PARTITION BY feed_date, order_id))
SELECT feed_date, category, {SALES_AGGREGATES}, {REVENUE} / count(*) AS avg_order_value
FROM kept JOIN passing USING (feed_date)
WHERE status = 'completed' AND category IS NOT NULL GROUP BY feed_date, category"""

UPSERTED_ORDERS = f"""WITH {ORDER_CTES}
SELECT order_id, line_no, feed_date, customer_id, order_date, product_id, quantity, unit_price,
    status, min(feed_date) OVER (PARTITION BY order_id) AS first_feed_date
FROM valid
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date DESC, line_no DESC) = 1"""

RESTATED_DAYS = f"""WITH {ORDER_CTES},
counted AS (
    SELECT *, CAST(order_date AS DATE) AS order_day FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date, line_no) = 1)
SELECT order_day, category, count(*) AS total_orders,
    count(*) FILTER (feed_date > order_day) AS late_orders, {REVENUE} AS total_revenue,
    {REVENUE} / count(*) AS avg_order_value, max(feed_date) AS last_feed_date
FROM counted WHERE status = 'completed' AND category IS NOT NULL GROUP BY order_day, category"""

LOAD_TEST_FAULT_COUNTS = """
WITH size AS (SELECT count(*) AS n, count(*) // 200 AS e FROM order_feed)
SELECT
    unnest(['quantity', 'unit_price', 'order_date', 'customer_id', 'product_id', 'all_faults',
        'clean', 'duplicate']) AS kind,
    unnest([e, e, e, e // 2, e - e // 2, n // 100, n - 4 * e - n // 100, n // 50]) AS row_count
FROM size"""

CHUNK_AUDIT = f"""WITH {ORDER_CTES},
pieces AS (
    SELECT quantity, failed_rules <> '' AS is_invalid,
        line_no IN (SELECT line_no FROM clean) AS is_kept,
        1 + (row_number() OVER (ORDER BY line_no) - 1) // ((count(*) OVER () + 10) // 11)
            AS piece_no
    FROM checked)
SELECT piece_no, count(*) AS rows_in, count(*) FILTER (is_invalid) AS invalid_rows,
    count(*) FILTER (NOT is_invalid AND NOT is_kept) AS duplicate_rows,
    count(*) FILTER (is_kept) AS kept_rows,
    CAST(coalesce(sum(quantity) FILTER (is_kept), 0) AS BIGINT) AS kept_quantity
FROM pieces GROUP BY piece_no"""
