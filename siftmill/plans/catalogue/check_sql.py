"""DuckDB reference queries for checking the product master results."""

_CDC_COLUMNS = ("product_name", "category", "price", "stock", "status")
_COMPARED_COLUMNS = (*_CDC_COLUMNS, "updated_at")
CDC_COLUMNS_SQL = ", ".join(_CDC_COLUMNS)
_COMPARED_COLUMNS_SQL = ", ".join(_COMPARED_COLUMNS)


def _concat_changed_sql(
    separator: str, template: str, columns: tuple[str, ...] = _COMPARED_COLUMNS
) -> str:
    """Build SQL concatenating ``template`` for each column that differs between ``o`` and ``n``."""
    case_template = "CASE WHEN o.{0} IS DISTINCT FROM n.{0} THEN " + template + " END"
    return f"concat_ws('{separator}', {', '.join(case_template.format(name) for name in columns)})"


_CHANGE_DETAIL_TEMPLATE = (
    "'{0}:' || coalesce(CAST(o.{0} AS VARCHAR), 'null')"
    " || '→' || coalesce(CAST(n.{0} AS VARCHAR), 'null')"
)

_DIFF_CTES = f"""
days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)),
pairs AS (
    FROM (SELECT next_date AS snapshot_date, product_id, struct_pack({_COMPARED_COLUMNS_SQL}) AS o
        FROM product_snapshots JOIN days USING (snapshot_date) WHERE next_date IS NOT NULL)
    FULL JOIN (SELECT snapshot_date, product_id, struct_pack({_COMPARED_COLUMNS_SQL}) AS n
        FROM product_snapshots) USING (snapshot_date, product_id)),
diffs AS (
    SELECT *, {_concat_changed_sql(",", "'{0}'")} AS changed,
        CASE WHEN o IS NULL THEN 'INSERT' WHEN n IS NULL THEN 'DELETE'
            WHEN changed <> '' THEN 'UPDATE' ELSE 'UNCHANGED' END AS change_type
    FROM pairs JOIN days USING (snapshot_date)),
latest AS (FROM diffs WHERE next_date IS NULL)"""


def _agg_by_change_type_sql(aggregate: str, suffix: str, change_types: str) -> str:
    return ", ".join(
        f"{aggregate} FILTER (change_type = '{change_type.upper()}') AS {change_type}_{suffix}"
        for change_type in change_types.split()
    )


_COUNT_AGGREGATES = f"""count(o) AS previous_count, count(n) AS current_count,
    {_agg_by_change_type_sql("count(*)", "count", "insert update delete unchanged")}"""

CHANGE_REPORT = f"""WITH {_DIFF_CTES}
SELECT product_id, change_type, if(change_type = 'UPDATE', changed, '-') AS changed_columns,
    CASE change_type WHEN 'UPDATE' THEN {_concat_changed_sql(", ", _CHANGE_DETAIL_TEMPLATE)}
        WHEN 'INSERT' THEN 'New record' WHEN 'DELETE' THEN 'Deleted record' ELSE '-' END AS details
FROM latest"""

CHANGE_COUNTS = f"WITH {_DIFF_CTES} SELECT {_COUNT_AGGREGATES} FROM latest"

CHANGE_COUNTS_PER_DATE = f"""WITH {_DIFF_CTES}
SELECT snapshot_date, previous_date, {_COUNT_AGGREGATES}
FROM diffs WHERE previous_date IS NOT NULL GROUP BY snapshot_date, previous_date"""

NIGHTLY_SUMMARIES = f"""WITH {_DIFF_CTES}
SELECT snapshot_date, {_COUNT_AGGREGATES},
    count(*) FILTER (change_type = 'UPDATE' AND o.price IS DISTINCT FROM n.price) AS audit_rows,
    count(*) FILTER (change_type = 'UPDATE' AND o.stock IS DISTINCT FROM n.stock) AS alert_rows,
    count(*) FILTER (change_type = 'UPDATE' AND o.stock IS DISTINCT FROM n.stock AND n.stock <= 10)
        AS low_stock_rows
FROM diffs GROUP BY snapshot_date"""

CHANGES_BY_CATEGORY = f"""WITH {_DIFF_CTES}
SELECT coalesce(n.category, o.category) AS category,
    {_agg_by_change_type_sql("count(*)", "count", "delete insert unchanged update")}
FROM latest WHERE coalesce(n.category, o.category) IS NOT NULL GROUP BY 1"""

MEAN_PRICES = f"""WITH {_DIFF_CTES}
SELECT coalesce(n.category, o.category) AS category,
    {_agg_by_change_type_sql("avg(coalesce(n.price, o.price))", "price", "delete insert unchanged update")}
FROM latest WHERE coalesce(n.category, o.category) IS NOT NULL GROUP BY 1"""

COLUMN_CHANGE_FREQUENCY = f"""WITH {_DIFF_CTES}
SELECT column_name, count(*) AS change_count,
    CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS frequency_rank
FROM (SELECT unnest(string_split(changed, ',')) AS column_name FROM latest
    WHERE change_type = 'UPDATE')
GROUP BY column_name"""

STOCK_CHANGES = f"""WITH {_DIFF_CTES}
SELECT product_id, n.product_name AS product_name, o.stock AS old_stock, n.stock AS new_stock,
    coalesce(n.stock <= 10, false) AS low_stock
FROM latest WHERE change_type = 'UPDATE' AND o.stock IS DISTINCT FROM n.stock"""


def _row_hash_sql(row_alias: str) -> str:
    cast_exprs = [f"CAST({row_alias}.{name} AS VARCHAR)" for name in _COMPARED_COLUMNS]
    length_prefixed = " || ".join(
        f"coalesce(strlen({expr}) || ':' || {expr}, '-')" for expr in cast_exprs
    )
    return f"CASE WHEN {row_alias} IS NOT NULL THEN sha256({length_prefixed}) END"


ROW_HASH_DIFF = f"""WITH {_DIFF_CTES}
SELECT product_id, change_type, if(change_type = 'UPDATE', changed, NULL) AS changed_columns,
    {_row_hash_sql("o")} AS old_fingerprint, {_row_hash_sql("n")} AS new_fingerprint
FROM latest WHERE change_type <> 'UNCHANGED'"""

SIDE_BY_SIDE = f"""WITH {_DIFF_CTES}
SELECT product_id,
    CASE WHEN n IS NULL THEN 'left_only' WHEN o IS NULL THEN 'right_only' ELSE 'both' END AS origin,
    o.price AS price_old, o.stock AS stock_old, o.status AS status_old,
    n.price AS price_new, n.stock AS stock_new, n.status AS status_new
FROM latest"""

PRICE_CHANGES = f"""WITH {_DIFF_CTES}
SELECT snapshot_date, product_id, previous_date, o.price AS old_price, n.price AS new_price,
    n.updated_at AS updated_at
FROM diffs WHERE change_type = 'UPDATE' AND o.price IS DISTINCT FROM n.price"""

PRODUCT_VERSIONS = f"""WITH {_DIFF_CTES},
spans AS (
    SELECT *, lead(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS valid_to
    FROM diffs WHERE change_type <> 'UNCHANGED')
SELECT product_id,
    CAST(row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date) AS INT) AS version_no,
    snapshot_date AS valid_from, valid_to, valid_to IS NULL AS is_current, n.*
FROM spans WHERE change_type <> 'DELETE'"""

MISSED_CHANGES = f"""WITH {_DIFF_CTES}
SELECT snapshot_date, product_id, change_type,
    CASE WHEN change_type = 'DELETE' THEN 'deleted'
        WHEN n.updated_at IS NULL THEN 'null_timestamp' ELSE 'stale_timestamp' END AS reason
FROM diffs
WHERE previous_date IS NOT NULL AND change_type <> 'UNCHANGED'
    AND NOT coalesce(n.updated_at > previous_date, false)"""

LOADED_PRODUCTS = f"""WITH {_DIFF_CTES}
SELECT product_id, n.*, change_type AS last_change_type, snapshot_date AS last_change_date
FROM diffs WHERE change_type <> 'UNCHANGED'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id)
    AND change_type <> 'DELETE'"""

EXTRACTS = f"""
WITH marks AS (
    SELECT snapshot_date, max(max(updated_at)) OVER (
        ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_used
    FROM product_snapshots GROUP BY snapshot_date)
SELECT snapshot_date, product_id, {_COMPARED_COLUMNS_SQL}, mark_used
FROM product_snapshots JOIN marks USING (snapshot_date)
WHERE mark_used IS NULL OR updated_at > mark_used"""

_FIRST_DATE = "(SELECT min(snapshot_date) FROM product_snapshots)"
_LAST_DATE = "(SELECT max(snapshot_date) FROM product_snapshots)"


def _replica_ctes(condition: str) -> str:
    return f"""
deciding AS (
    FROM product_change_log WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1),
replica AS (
    SELECT product_id, {CDC_COLUMNS_SQL}, change_id AS last_change_id
    FROM deciding WHERE action <> 'DELETE'
    UNION ALL
    SELECT product_id, {CDC_COLUMNS_SQL}, NULL
    FROM product_snapshots ANTI JOIN deciding USING (product_id)
    WHERE snapshot_date = {_FIRST_DATE})"""


REPLAYED_PRODUCTS = f"WITH {_replica_ctes('true')} FROM replica"

_BETWEEN_SNAPSHOTS = (
    f"CAST(changed_at AS DATE) BETWEEN {_FIRST_DATE} + 1 AND {_LAST_DATE}"
)

REPLICA_DRIFT = f"""WITH {_replica_ctes(_BETWEEN_SNAPSHOTS)},
compared AS (
    SELECT product_id, {_concat_changed_sql(",", "'{0}'", _CDC_COLUMNS)} AS changed,
        CASE WHEN o.product_id IS NULL THEN 'missing_in_replica'
            WHEN n.product_id IS NULL THEN 'extra_in_replica'
            WHEN changed <> '' THEN 'values_differ' END AS issue_type
    FROM replica o
    FULL JOIN (FROM product_snapshots WHERE snapshot_date = {_LAST_DATE}) n USING (product_id))
SELECT product_id, issue_type, if(issue_type = 'values_differ', changed, NULL) AS differing_columns,
    change_id AS last_change_id
FROM compared LEFT JOIN deciding USING (product_id) WHERE issue_type IS NOT NULL"""

ROUND_TRIP_SNAPSHOTS = """
SELECT nullif(product_id, '') AS product_id, snapshot_date,
    nullif(product_name, '') AS product_name, nullif(category, '') AS category, price, stock,
    nullif(status, '') AS status, updated_at
FROM product_snapshots"""

EXPENSIVE_PRODUCTS = """
SELECT snapshot_date, category, count(*) AS product_count, avg(price) AS avg_price
FROM product_snapshots WHERE price > 10000 GROUP BY snapshot_date, category"""

PRODUCT_LABELS = """
SELECT product_id, snapshot_date, if(price > 10000, 'high', 'regular') AS price_class,
    product_name || '(' || price || ')' AS summary
FROM product_snapshots"""
