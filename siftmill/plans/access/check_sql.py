"""DuckDB reference queries for validating the page event results."""

from siftmill.plans.check_sql import divide_half_even_sql, parse_timestamp_sql

VALID_EVENTS = f"""
FROM (SELECT * REPLACE ({parse_timestamp_sql("logged_at")} AS logged_at) FROM access_log)
WHERE logged_at IS NOT NULL AND coalesce(duration_sec, 0) >= 0"""

CLEAN_EVENTS = f"""
WITH events AS ({VALID_EVENTS}),
medians AS (SELECT action, median(CAST(duration_sec AS DOUBLE)) AS fill FROM events GROUP BY action)
SELECT user_id, logged_at, page, action, coalesce(duration_sec, fill) AS duration_sec, status_code,
    CAST(hour(logged_at) AS INT) AS hour,
    if(string_split(page, '/')[2] = 'products', 'product', string_split(page, '/')[2])
        AS page_category
FROM events LEFT JOIN medians USING (action) WHERE status_code < 400"""

DISTINCT_ROWS = "SELECT DISTINCT * FROM access_log"

HOURLY_REPORT = f"""
SELECT hour, count(page) AS access_count, count(DISTINCT user_id) AS unique_users,
    {divide_half_even_sql("sum(duration_sec * 2)", "2 * count(duration_sec)", 1)} AS avg_duration
FROM ({CLEAN_EVENTS}) GROUP BY hour"""

USER_SUMMARY = f"""
SELECT user_id, count(*) FILTER (action = 'view') AS total_views,
    coalesce(sum(duration_sec), 0) AS total_duration,
    count(*) FILTER (action = 'purchase') > 0 AS has_purchased
FROM ({CLEAN_EVENTS}) WHERE user_id IS NOT NULL GROUP BY user_id"""
