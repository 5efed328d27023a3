"""Staff jobs that run on the recorded ``api_responses`` of a warehouse directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from siftmill.plans.staff import departments, salaries
from siftmill.plans.staff.fetching import fetch_all
from siftmill.sources.paged import RecordedService
from siftmill.sources.tables import API_RESPONSES
from siftmill.workspace import scratch_path

# Tenure is reported as of the start of the fiscal year.
AS_OF_DATE = datetime.date(2025, 4, 1)


def _load_recorded_service(spark: SparkSession, warehouse: str) -> RecordedService:
    return RecordedService(API_RESPONSES.load(spark, warehouse))


def staff_api_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the staff job on the recorded API responses and return the written department report."""
    result = salaries.run(
        _load_recorded_service(spark, warehouse),
        AS_OF_DATE,
        scratch_path(spark, "staff"),
    )
    return result["department_report"]


def api_department_master(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return every site's full department list, as written to the master table."""
    result = departments.run(
        _load_recorded_service(spark, warehouse), scratch_path(spark, "departments")
    )
    return result["department_master"]


def api_fetch_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count requests, retries, failures and fetched employees per site."""
    return fetch_all(_load_recorded_service(spark, warehouse)).audit


def employees_enriched(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all fetched employees with department names added and missing salaries imputed."""
    fetch_result = fetch_all(_load_recorded_service(spark, warehouse))
    return salaries.enrich_employees(
        fetch_result.employees(), fetch_result.departments()
    )


def learned_salary_imputation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict missing salaries with a per-department linear regression on tenure."""
    return salaries.predict_from_tenure(
        fetch_all(_load_recorded_service(spark, warehouse)).employees()
    )
