"""DuckDB reference queries for web orders. These validate JSON syntax but not field types."""

_BODY_SCHEMA = """{"orders": [{"order_id": "VARCHAR",
    "customer": {"id": "VARCHAR", "name": "VARCHAR", "email": "VARCHAR"},
    "items": [{"product_id": "VARCHAR", "name": "VARCHAR", "quantity": "BIGINT",
        "price": "BIGINT"}],
    "order_date": "VARCHAR", "status": "VARCHAR"}]}"""

DOCUMENT_CTES = f"""
readable AS (
    SELECT doc_no, from_json(if(json_valid(body), body, NULL), '{_BODY_SCHEMA}').orders AS listed
    FROM order_documents),
occurrences AS (
    SELECT doc_no, row_number() OVER (ORDER BY doc_no, place) AS sequence, unnest(entry)
    FROM (SELECT doc_no, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
        FROM readable)
    WHERE entry.order_id IS NOT NULL),
web_customers AS (
    SELECT o.customer.id AS customer_id, o.customer.name AS name, o.customer.email AS email
    FROM occurrences o WHERE o.customer.id IS NOT NULL
    QUALIFY sequence = max(sequence) OVER (PARTITION BY o.customer.id)),
web_orders AS (
    SELECT order_id, o.customer.id AS customer_id, order_date, status FROM occurrences o
    QUALIFY sequence = max(sequence) OVER (PARTITION BY order_id)),
listed_items AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM occurrences),
web_items AS (
    SELECT row_number() OVER (ORDER BY sequence, place) AS id, order_id,
        item.product_id AS product_id, item.name AS product_name, item.quantity AS quantity,
        item.price AS price
    FROM listed_items)"""

CUSTOMER_TABLE = f"WITH {DOCUMENT_CTES} FROM web_customers"
ORDER_TABLE = f"WITH {DOCUMENT_CTES} FROM web_orders"
ITEM_TABLE = f"WITH {DOCUMENT_CTES} FROM web_items"

CUSTOMER_SPEND = f"""WITH {DOCUMENT_CTES}
SELECT customer_id, name, CAST(sum(quantity * price) AS BIGINT) AS total_amount
FROM web_items JOIN web_orders USING (order_id) LEFT JOIN web_customers USING (customer_id)
WHERE status = 'completed' GROUP BY customer_id, name"""

BEST_SELLERS = f"""WITH {DOCUMENT_CTES}
SELECT product_id, product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    rank() OVER (ORDER BY sum(quantity) DESC NULLS LAST) AS quantity_rank
FROM web_items JOIN web_orders USING (order_id)
WHERE status = 'completed' GROUP BY product_id, product_name"""

LOAD_ISSUES = f"""WITH {DOCUMENT_CTES}
SELECT 'unreadable_document' AS issue_type, doc_no, NULL AS order_id, 1 AS occurrences
FROM order_documents WHERE NOT json_valid(body)
UNION ALL
SELECT 'missing_order_id', doc_no, NULL, count(*)
FROM (SELECT doc_no, unnest(listed) AS entry FROM readable)
WHERE entry.order_id IS NULL GROUP BY doc_no
UNION ALL
SELECT 'repeated_order_id', max(doc_no), order_id, count(*)
FROM occurrences GROUP BY order_id HAVING count(*) > 1"""
