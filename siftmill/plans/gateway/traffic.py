"""Report slow requests and per-endpoint traffic, mean latency and error rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from siftmill.functions.numbers import rounded_ratio, wide_sum
from siftmill.functions.web import is_error
from siftmill.plans.results import JobResult, finish
from siftmill.sources.delimited import Dialect, read_csv
from siftmill.sources.outputs import publish
from siftmill.sources.tables import REQUEST_LOG
from siftmill.workspace import materialize

SLOW_THRESHOLD_MS = 1000


def endpoint_stats(requests: DataFrame) -> DataFrame:
    """Compute request count, mean latency and error rate per endpoint, including a null group."""
    request_count = count("*")
    return requests.groupBy("endpoint").agg(
        request_count.alias("count"),
        rounded_ratio(wide_sum("response_time_ms"), request_count, 2).alias(
            "avg_response_time"
        ),
        rounded_ratio(count_if(is_error("status_code")), request_count, 2).alias(
            "error_rate"
        ),
    )


def filter_slow_requests(
    requests: DataFrame, threshold_ms: int = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Return the requests slower than ``threshold_ms``, regardless of status code."""
    return requests.filter(col("response_time_ms") > threshold_ms).drop("status_code")


def run(
    spark: SparkSession,
    source_path: str,
    output_path: str | None = None,
    slow_threshold_ms: int = SLOW_THRESHOLD_MS,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Compute ``endpoint_stats`` and ``slow_requests`` from a CSV log.

    Results are written only if ``output_path`` is set. The job fails before writing if a status
    code or response time is not an integer.
    """
    integer_columns = "status_code", "response_time_ms"
    requests = read_csv(
        spark, source_path, REQUEST_LOG, dialect, mandatory=integer_columns
    )
    results = {
        "endpoint_stats": materialize(endpoint_stats(requests)),
        "slow_requests": filter_slow_requests(requests, slow_threshold_ms),
    }
    return finish(
        "request log", publish(results, output_path) if output_path else results
    )
