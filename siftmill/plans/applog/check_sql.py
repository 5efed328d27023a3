"""DuckDB reference queries for checking the application log results."""

from siftmill.plans.check_sql import (
    WHITE_SPACE,
    is_not_blank_sql,
    divide_half_even_sql,
    parse_timestamp_sql,
)

_WORD_PATTERN = r"([\pL\pN_]+)"
_LINE_PATTERN = (
    rf"^(\d+-\d+-\d+ \d+:\d+:\d+) \[{_WORD_PATTERN}\] server={_WORD_PATTERN} endpoint=([^{WHITE_SPACE}]+)"
    rf" method={_WORD_PATTERN} status=(\d{{1,9}}) response_time=(\d{{1,9}})ms"
)

PARSED_LINES = f"""
WITH matched AS (
    SELECT line_no, regexp_extract(line, '{_LINE_PATTERN}',
        ['stamp', 'level', 'server', 'endpoint', 'method', 'status', 'took']) AS found
    FROM app_log_lines)
FROM (
    SELECT line_no, {parse_timestamp_sql("found.stamp")} AS logged_at, found.level AS level,
        found.server AS server, found.endpoint AS endpoint, found.method AS method,
        TRY_CAST(found.status AS INT) AS status, TRY_CAST(found.took AS BIGINT) AS response_time
    FROM matched)
WHERE logged_at IS NOT NULL"""

SKIPPED_LINES = rf"""
SELECT line_no, line, CASE
    WHEN NOT {is_not_blank_sql("line")} THEN 'blank'
    WHEN NOT regexp_matches(line, '^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'no_time'
    WHEN {parse_timestamp_sql("line[:19]")} IS NULL THEN 'impossible_time'
    ELSE 'malformed_fields' END AS reason
FROM app_log_lines ANTI JOIN ({PARSED_LINES}) USING (line_no)"""

ERROR_COUNT = "count(*) FILTER (status >= 400)"
ERROR_PERCENT = divide_half_even_sql(f"100 * {ERROR_COUNT}", "count(*)", 1)
_AVG_RESPONSE_TIME = divide_half_even_sql("sum(response_time)", "count(*)", 1)

SERVER_METRICS = f"""
SELECT server, count(*) AS total_requests, {ERROR_COUNT} AS error_count, {ERROR_PERCENT} AS error_rate,
    {_AVG_RESPONSE_TIME} AS avg_response_time
FROM ({PARSED_LINES}) GROUP BY server"""

ENDPOINT_RANKING = f"""
SELECT endpoint, count(*) AS total_request, {ERROR_COUNT} AS error_count,
    {_AVG_RESPONSE_TIME} AS avg_response_time, rank() OVER (ORDER BY {ERROR_COUNT} DESC) AS error_rank
FROM ({PARSED_LINES}) GROUP BY endpoint"""

HIGH_ERROR_MINUTES = f"""
SELECT strftime(logged_at, '%H:%M') AS minute, count(*) AS request_count, {ERROR_COUNT} AS error_count,
    {ERROR_PERCENT} AS error_rate
FROM ({PARSED_LINES}) GROUP BY 1 HAVING error_rate > 50"""
