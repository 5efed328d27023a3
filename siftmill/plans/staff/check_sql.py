"""DuckDB reference queries for the staff results. These validate JSON syntax, but not types."""

from siftmill.plans.check_sql import divide_half_even_sql

_BODY_SCHEMA = """{"data": [{"id": "BIGINT", "name": "VARCHAR", "department_id": "BIGINT",
    "salary": "BIGINT", "join_date": "VARCHAR", "status": "VARCHAR"}],
    "pagination": {"total_pages": "BIGINT"}}"""

_FETCH_CTES = f"""
attempts AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, endpoint, page ORDER BY response_no) AS try
    FROM api_responses),
answers AS (
    SELECT site_id, endpoint, page, min(try) - 1 AS failures,
        from_json(arg_min(body, try), '{_BODY_SCHEMA}') AS answer
    FROM attempts WHERE try <= 3 AND http_status < 400 AND json_valid(body) GROUP BY ALL),
needed AS (
    SELECT DISTINCT site_id, unnest(['/api/departments', '/api/employees']) AS endpoint, 1 AS page
    FROM api_responses
    UNION ALL
    SELECT site_id, endpoint, unnest(generate_series(2, answer.pagination.total_pages))
    FROM answers WHERE endpoint = '/api/employees' AND page = 1),
requests AS (FROM needed LEFT JOIN answers USING (site_id, endpoint, page)),
entries AS (
    SELECT site_id, endpoint, unnest(answer.data) AS entry,
        generate_subscripts(answer.data, 1) AS place
    FROM requests),
employees AS (
    SELECT site_id, entry.id AS id, entry.name AS name, entry.department_id AS department_id,
        entry.salary AS salary,
        CASE WHEN regexp_full_match(entry.join_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(entry.join_date AS DATE) END AS join_date,
        entry.status AS status
    FROM entries WHERE endpoint = '/api/employees'
        AND site_id NOT IN (SELECT site_id FROM requests WHERE failures IS NULL))"""

DEPARTMENT_MASTER = f"""WITH {_FETCH_CTES}
SELECT site_id, CAST(place AS INT) AS list_position, entry.id AS department_id,
    entry.name AS department_name
FROM entries WHERE endpoint = '/api/departments'"""

FETCH_AUDIT = f"""WITH {_FETCH_CTES},
received AS (
    SELECT site_id, count(*) AS employees, count(*) - count(entry.salary) AS unpaid
    FROM entries WHERE endpoint = '/api/employees' GROUP BY site_id)
SELECT site_id, count(*) AS requests, CAST(sum(coalesce(failures, 2)) AS BIGINT) AS retries,
    count(*) - count(failures) AS unanswered, coalesce(max(employees), 0) AS employee_count,
    coalesce(max(unpaid), 0) AS null_salary_count, count(*) = count(failures) AS is_complete
FROM requests LEFT JOIN received USING (site_id) GROUP BY site_id"""

ENRICHED_EMPLOYEES = f"""WITH {_FETCH_CTES},
means AS (SELECT site_id, department_id, avg(salary) AS mean FROM employees GROUP BY ALL),
departments AS (
    SELECT site_id, entry.id AS department_id, first(entry.name ORDER BY place) AS department_name
    FROM entries WHERE endpoint = '/api/departments' GROUP BY ALL)
SELECT site_id, id, name, department_id, coalesce(salary, mean) AS salary, join_date, status,
    department_name
FROM employees LEFT JOIN means USING (site_id, department_id)
LEFT JOIN departments USING (site_id, department_id)"""

_AVG_TENURE_YEARS = divide_half_even_sql(
    "4 * sum(DATE '2025-04-01' - join_date)", "1461 * count(join_date)", 1
)

DEPARTMENT_REPORT = f"""
SELECT site_id, department_name, count(*) FILTER (status = 'active') AS active_count,
    avg(salary) AS avg_salary, max(salary) AS max_salary, min(salary) AS min_salary,
    {_AVG_TENURE_YEARS} AS avg_years_of_service
FROM ({ENRICHED_EMPLOYEES}) WHERE department_name IS NOT NULL GROUP BY site_id, department_name"""

PREDICTED_SALARIES = f"""WITH {_FETCH_CTES},
dated AS (SELECT *, join_date - DATE '1970-01-01' AS day FROM employees),
fits AS (
    SELECT site_id, department_id, avg(salary) AS mean, regr_intercept(salary, day) AS intercept,
        CASE WHEN count(DISTINCT day) >= 5 THEN regr_slope(salary, day) END AS slope
    FROM dated WHERE salary IS NOT NULL GROUP BY site_id, department_id)
SELECT site_id, id, department_id, coalesce(intercept + slope * day, mean) AS predicted_salary,
    CASE WHEN slope * day IS NOT NULL THEN 'trend' WHEN mean IS NOT NULL THEN 'mean' ELSE 'none' END
        AS basis
FROM dated LEFT JOIN fits USING (site_id, department_id) WHERE salary IS NULL"""
