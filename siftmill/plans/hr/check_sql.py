"""DuckDB reference queries for validating the HR job results."""

from siftmill.plans.check_sql import divide_half_even_sql


def _minute_of_day_sql(time_col: str) -> str:
    return f"""CASE WHEN regexp_full_match({time_col}, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
        THEN CAST(split_part({time_col}, ':', 1) AS INT) * 60 + CAST(right({time_col}, 2) AS INT) END"""


_WORKLOAD_CTES = f"""
shifts AS (
    SELECT *, {_minute_of_day_sql("clock_out")} - {_minute_of_day_sql("clock_in")} AS minutes FROM hr_attendance),
workloads AS (
    SELECT emp_id, name, dept_id, dept_name,
        coalesce(sum({divide_half_even_sql("minutes", "6", 0)}), 0) AS tenths,
        count(*) FILTER (status = 'overtime' AND clock_in IS NOT NULL) AS overtime
    FROM hr_employees JOIN hr_departments USING (dept_id) LEFT JOIN shifts USING (emp_id)
    WHERE dept_name IS NOT NULL GROUP BY ALL)"""

EMPLOYEE_REPORT = f"""WITH {_WORKLOAD_CTES}
SELECT emp_id, name, dept_name, tenths / 10 AS total_hours, overtime AS overtime_count
FROM workloads WHERE name IS NOT NULL"""

DEPARTMENT_REPORT = f"""WITH {_WORKLOAD_CTES}
SELECT dept_id, dept_name, count(*) AS employee_count, sum(tenths) / 10 AS total_work_hours,
    count(*) FILTER (overtime > 0) AS overtime_count
FROM workloads GROUP BY dept_id, dept_name"""

DATA_ISSUES = """
SELECT 'invalid_dept' AS issue_type, emp_id AS record_id,
    'department ' || coalesce(dept_id, 'null') || ' is not in the master' AS detail
FROM hr_employees ANTI JOIN hr_departments USING (dept_id)
UNION ALL
SELECT 'invalid_emp', emp_id,
    'unknown employee attended on ' || coalesce(CAST(work_date AS VARCHAR), 'null')
FROM hr_attendance ANTI JOIN hr_employees USING (emp_id)
UNION ALL
SELECT 'missing_clock_in', emp_id, 'no clock-in on ' || coalesce(CAST(work_date AS VARCHAR), 'null')
FROM hr_attendance WHERE clock_in IS NULL"""

TOP_MANAGERS = """
WITH RECURSIVE bosses AS (
    SELECT e.emp_id, m.emp_id AS boss
    FROM hr_employees e LEFT JOIN hr_departments d ON d.dept_id = e.dept_id
    LEFT JOIN hr_employees m ON m.emp_id = d.manager_id AND m.emp_id <> e.emp_id),
lines AS (
    SELECT emp_id, emp_id AS top_emp_id, 0 AS chain_length FROM bosses WHERE boss IS NULL
    UNION ALL
    SELECT b.emp_id, top_emp_id, chain_length + 1 FROM lines JOIN bosses b ON b.boss = lines.emp_id)
SELECT emp_id, top_emp_id, chain_length, top_emp_id IS NULL AS reaches_loop
FROM hr_employees LEFT JOIN lines USING (emp_id)"""
