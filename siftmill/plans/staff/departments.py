"""The department master table: all departments of every site, including those without staff."""

from pyspark.sql.functions import col, posexplode

from siftmill.plans.results import JobResult, finish, log
from siftmill.plans.staff.fetching import DEPARTMENTS_ENDPOINT
from siftmill.sources.outputs import publish_with_counts, write_table
from siftmill.sources.paged import PagedService, RetryPolicy
from siftmill.workspace import materialize


def run(
    service: PagedService, output_path: str, retry_policy: RetryPolicy = RetryPolicy()
) -> JobResult:
    """Overwrite ``department_master`` and list sites that exhausted retries in ``failed_sites``."""
    responses = materialize(service.fetch(DEPARTMENTS_ENDPOINT, 1, None, retry_policy))
    department_master = responses.select("site_id", posexplode("answer.data")).select(
        "site_id",
        (col("pos") + 1).alias("list_position"),
        col("col.id").alias("department_id"),
        col("col.name").alias("department_name"),
    )
    failed_sites = service.sites().join(responses, "site_id", "anti")
    results = {"department_master": department_master, "failed_sites": failed_sites}
    outputs, row_counts = publish_with_counts(results, output_path, write_table)
    if row_counts["failed_sites_rows"]:
        log.warning("%d sites ran out of attempts", row_counts["failed_sites_rows"])
    return finish("department master", outputs, **row_counts)
