"""Fetch the departments and all employee pages for every site."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, inline, lit, min_by, posexplode

from siftmill.functions.numbers import total
from siftmill.functions.times import parse_date
from siftmill.operators.joins import lookup_join
from siftmill.operators.reshape import union_by_name
from siftmill.sources.paged import Endpoint, PagedService, RetryPolicy
from siftmill.workspace import materialize, run_concurrently

DEPARTMENTS_ENDPOINT = Endpoint(
    "/api/departments", "data ARRAY<STRUCT<id: BIGINT, name: STRING>>", is_paged=False
)
EMPLOYEES_ENDPOINT = Endpoint(
    "/api/employees",
    "data ARRAY<STRUCT<id: BIGINT, name: STRING, department_id: BIGINT, salary: BIGINT,"
    " join_date: STRING, status: STRING>>,"
    " pagination STRUCT<page: BIGINT, per_page: BIGINT, total_count: BIGINT, total_pages: BIGINT>",
)


@dataclass(frozen=True)
class FetchResult:
    """The successfully fetched pages of all sites, with per-site request metrics in ``audit``."""

    department_pages: DataFrame
    employee_pages: DataFrame
    audit: DataFrame

    def failed_sites(self) -> DataFrame:
        """Return the audit rows of sites where at least one request exhausted its retries."""
        return self.audit.filter(~col("is_complete"))

    def employees(self) -> DataFrame:
        """Return employees from fully fetched sites only, as a partial list would be misleading."""
        failed_site_ids = self.failed_sites().select("site_id")
        pages = lookup_join(self.employee_pages, failed_site_ids, ["site_id"], "anti")
        raw_employees = pages.select("site_id", inline("answer.data"))
        return raw_employees.withColumn("join_date", parse_date("join_date"))

    def departments(self) -> DataFrame:
        """Return each site's department names, deduplicated by id to keep the first entry."""
        return (
            self.department_pages.select("site_id", posexplode("answer.data"))
            .groupBy("site_id", col("col.id").alias("department_id"))
            .agg(min_by("col.name", "pos").alias("department_name"))
        )


def fetch_all(
    service: PagedService, retry_policy: RetryPolicy = RetryPolicy()
) -> FetchResult:
    """Read each site's page count from its first page, then fetch the remaining pages.

    Every request is attempted, even if another request to the same site has failed.
    """
    sites = service.sites()
    department_pages, first_pages = run_concurrently(
        sites.sparkSession,
        [
            lambda: materialize(
                service.fetch(DEPARTMENTS_ENDPOINT, 1, None, retry_policy)
            ),
            lambda: materialize(
                service.fetch(EMPLOYEES_ENDPOINT, 1, None, retry_policy)
            ),
        ],
    )
    page_counts = first_pages.select(
        "site_id", col("answer.pagination.total_pages").alias("last_page")
    ).filter(col("last_page") > 1)
    remaining_pages = materialize(
        service.fetch(EMPLOYEES_ENDPOINT, 2, page_counts, retry_policy)
    )
    employee_pages = first_pages.unionByName(remaining_pages)
    audit = _build_fetch_audit(
        sites, page_counts, department_pages, employee_pages, retry_policy
    )
    return FetchResult(department_pages, employee_pages, materialize(audit))


def _build_fetch_audit(
    sites: DataFrame,
    page_counts: DataFrame,
    department_pages: DataFrame,
    employee_pages: DataFrame,
    retry_policy: RetryPolicy,
) -> DataFrame:
    """Compute per-site fetch metrics by aggregating a union of partial counts, to avoid joins."""
    response_columns = "site_id", lit(1).alias("answered"), "failed_attempts"
    null_salary_employees = F.filter(
        "answer.data", lambda employee: employee["salary"].isNull()
    )
    partial_counts = [
        sites.withColumn("needed", lit(2)),
        page_counts.select("site_id", (col("last_page") - 1).alias("needed")),
        department_pages.select(*response_columns),
        employee_pages.select(
            *response_columns,
            array_size("answer.data").alias("employees"),
            array_size(null_salary_employees).alias("unpaid"),
        ),
    ]
    failed_request_count = total("needed") - total("answered")
    return (
        union_by_name(partial_counts)
        .groupBy("site_id")
        .agg(
            total("needed").alias("requests"),
            (
                total("failed_attempts")
                + failed_request_count * (retry_policy.attempts - 1)
            ).alias("retries"),
            failed_request_count.alias("unanswered"),
            total("employees").alias("employee_count"),
            total("unpaid").alias("null_salary_count"),
            (failed_request_count == 0).alias("is_complete"),
        )
    )
