"""Impute missing salaries and build per-department staff reports."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    regr_intercept,
    regr_slope,
    unix_date,
    when,
)

from siftmill.functions.numbers import safe_divide, rounded_ratio, stable_sum, total
from siftmill.functions.times import date_literal
from siftmill.operators.impute import fill_nulls_by_group, mean_fills
from siftmill.operators.joins import lookup_join
from siftmill.plans.results import JobResult, finish, log
from siftmill.plans.staff.fetching import fetch_all
from siftmill.sources.outputs import publish
from siftmill.sources.paged import PagedService, RetryPolicy

# Department IDs are only unique within a site.
DEPARTMENT_KEYS = ["site_id", "department_id"]

MIN_TREND_DATES = 5
_DAYS_IN_FOUR_YEARS = 1461


def enrich_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the department name and impute null salaries with the department mean."""
    department_means = mean_fills(employees, "salary", DEPARTMENT_KEYS).join(
        departments, DEPARTMENT_KEYS, "left"
    )
    return fill_nulls_by_group(employees, "salary", department_means, DEPARTMENT_KEYS)


def department_report(enriched: DataFrame, as_of: datetime.date) -> DataFrame:
    """Aggregate active headcount, salary and tenure by site and department name.

    Salary and tenure statistics include employees of every status.
    """
    tenure_days = datediff(date_literal(as_of), "join_date")
    avg_years = rounded_ratio(
        F.sum(tenure_days) * 4, count("join_date") * _DAYS_IN_FOUR_YEARS, 1
    )
    return (
        enriched.dropna(subset=["department_name"])
        .groupBy("site_id", "department_name")
        .agg(
            count_if(col("status") == "active").alias("active_count"),
            safe_divide(stable_sum("salary"), count("salary")).alias("avg_salary"),
            F.max("salary").alias("max_salary"),
            F.min("salary").alias("min_salary"),
            avg_years.alias("avg_years_of_service"),
        )
    )


def predict_from_tenure(
    employees: DataFrame, min_dates: int = MIN_TREND_DATES
) -> DataFrame:
    """Predict each missing salary and report its ``basis``: ``trend``, ``mean`` or ``none``.

    The trend is a per-department least-squares regression of salary on join date, and requires
    at least ``min_dates`` distinct dates. All regressions are fitted in a single aggregation.
    """
    salary = col("salary")
    join_day = unix_date("join_date")
    models = (
        employees.filter(salary.isNotNull())
        .groupBy(*DEPARTMENT_KEYS)
        .agg(
            count_distinct("join_date").alias("dates"),
            regr_slope(salary, join_day).alias("slope"),
            regr_intercept(salary, join_day).alias("intercept"),
            avg(salary).alias("mean"),
        )
    )
    trend = when(col("dates") >= min_dates, col("intercept") + col("slope") * join_day)
    basis = when(trend.isNotNull(), "trend").when(col("mean").isNotNull(), "mean")
    return lookup_join(
        employees.filter(salary.isNull()), models, DEPARTMENT_KEYS
    ).select(
        "site_id",
        "id",
        "department_id",
        coalesce(trend, "mean").alias("predicted_salary"),
        basis.otherwise("none").alias("basis"),
    )


def run(
    service: PagedService,
    as_of: datetime.date,
    output: str,
    retry: RetryPolicy = RetryPolicy(),
) -> JobResult:
    """Fetch all sites and write ``employees_enriched`` and ``department_report``.

    Sites that exhaust their retries appear only in ``failed_sites``.
    """
    fetched = fetch_all(service, retry)
    enriched = enrich_employees(fetched.employees(), fetched.departments())
    results = {
        "employees_enriched": enriched,
        "department_report": department_report(enriched, as_of),
        "failed_sites": fetched.failed_sites(),
    }
    outputs = publish(results, output)
    is_complete = col("is_complete")
    counts = fetched.audit.agg(
        total(when(is_complete, col("employee_count"))).alias("employees"),
        total(when(is_complete, col("null_salary_count"))).alias("null_salaries"),
        count_if(~is_complete).alias("failed_sites"),
    ).first()
    if counts.failed_sites:
        log.warning(
            "%d sites ran out of attempts; see %s/failed_sites",
            counts.failed_sites,
            output,
        )
    return finish("staff service", outputs, **counts.asDict())
