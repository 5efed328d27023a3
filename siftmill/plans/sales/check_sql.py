"""DuckDB reference queries for verifying the store sales results."""

from siftmill.plans.check_sql import (
    is_not_blank_sql,
    parse_number_sql,
    parse_timestamp_sql,
)

_TYPED_COLUMNS = f"""{parse_number_sql("quantity")} AS quantity, {parse_number_sql("unit_price")} AS unit_price,
    {parse_timestamp_sql("order_date")} AS order_date"""

FIRST_LINES = "FROM sales_raw ORDER BY line_no LIMIT 5"

CLEAN_LINES = f"""
SELECT line_no, order_id, product_name, quantity, unit_price, order_date, customer_id,
    quantity * unit_price AS sales_amount
FROM (SELECT * REPLACE ({_TYPED_COLUMNS}) FROM sales_raw)
WHERE product_name <> '' AND order_date IS NOT NULL AND quantity >= 0"""

PRODUCT_TOTALS = f"""
SELECT product_name, fsum(quantity) AS total_quantity,
    coalesce(fsum(sales_amount), 0) AS total_sales_amount
FROM ({CLEAN_LINES}) GROUP BY product_name"""

_VALIDATION_CTES = """
flagged AS (
    SELECT *,
        coalesce(category NOT IN ('Electronics', 'Clothing', 'Food', 'Books'), true)
            AS bad_category,
        coalesce(NOT regexp_full_match(order_id, 'ORD-[0-9]{8}'), true) AS bad_id
    FROM sales_raw),
checked AS (
    SELECT *, CASE WHEN bool_or(bad_category) OVER batch THEN 'category'
        WHEN bool_or(bad_id) OVER batch THEN 'order_id' END AS failed_check
    FROM flagged WINDOW batch AS (PARTITION BY batch_id))"""

VIOLATIONS = f"""WITH {_VALIDATION_CTES}
SELECT batch_id, failed_check, if(failed_check = 'category', category, order_id) AS bad_value,
    count(*) AS row_count
FROM checked WHERE if(failed_check = 'category', bad_category, bad_id) GROUP BY ALL"""

ACCEPTED_LINES = f"""WITH {_VALIDATION_CTES},
firsts AS (
    SELECT * REPLACE ({_TYPED_COLUMNS}) FROM checked WHERE failed_check IS NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id))
SELECT order_id, line_no, product_id, category, CAST(trunc(firsts.quantity) AS BIGINT) AS quantity,
    unit_price, order_date, customer_id
FROM firsts
WHERE firsts.quantity >= 1 AND unit_price > 0 AND order_date IS NOT NULL
    AND {is_not_blank_sql("product_id")} AND {is_not_blank_sql("customer_id")}"""

CATEGORY_SALES = f"""
SELECT category, order_date, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    fsum(quantity * unit_price) AS total_amount
FROM ({ACCEPTED_LINES}) GROUP BY category, order_date"""
