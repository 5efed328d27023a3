"""DuckDB reference queries for validating the gateway reports."""

from siftmill.plans.check_sql import divide_half_even_sql

ENDPOINT_STATS = f"""
SELECT endpoint, count(*) AS count,
    {divide_half_even_sql("sum(response_time_ms)", "count(*)", 2)} AS avg_response_time,
    {divide_half_even_sql("count(*) FILTER (status_code >= 400)", "count(*)", 2)} AS error_rate
FROM request_log GROUP BY endpoint"""

SLOW_REQUESTS = """
SELECT logged_at, user_id, endpoint, response_time_ms
FROM request_log WHERE response_time_ms > 1000"""

LATENCY_STATS = """
SELECT endpoint, count(*) AS request_count,
    min(response_time_ms) AS min_ms, max(response_time_ms) AS max_ms,
    avg(response_time_ms) AS mean_ms, median(CAST(response_time_ms AS DOUBLE)) AS median_ms,
    stddev_samp(response_time_ms) AS stddev_ms
FROM request_log WHERE endpoint IS NOT NULL GROUP BY endpoint"""

REQUESTS_WITH_ENDPOINT_STATS = f"""
SELECT logged_at, user_id, endpoint, response_time_ms,
    mean_ms AS endpoint_mean_ms, median_ms AS endpoint_median_ms
FROM request_log LEFT JOIN ({LATENCY_STATS}) USING (endpoint)"""

TRIMMED_MEANS = """
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
        row_number() OVER (PARTITION BY user_id ORDER BY response_time_ms) AS place
    FROM request_log WHERE user_id IS NOT NULL)
SELECT user_id, n AS request_count, avg(response_time_ms) AS trimmed_mean_ms
FROM placed WHERE place > n // 10 AND place <= n - n // 10 GROUP BY user_id, n"""
