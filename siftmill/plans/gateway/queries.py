"""Gateway queries over the ``request_log`` table in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from siftmill.plans.gateway import latency, traffic
from siftmill.sources.delimited import ROUND_TRIP_DIALECT
from siftmill.sources.landing import land
from siftmill.sources.tables import REQUEST_LOG


def request_log_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stage the log as CSV, run the request log job and return the endpoint statistics."""
    source_path = land(REQUEST_LOG.load(spark, warehouse))
    return traffic.run(spark, source_path, dialect=ROUND_TRIP_DIALECT)["endpoint_stats"]


def slow_requests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the requests that took longer than one second."""
    return traffic.filter_slow_requests(REQUEST_LOG.load(spark, warehouse))


def endpoint_latency_spread(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the exact median, standard deviation and range of response times per endpoint."""
    return latency.compute_latency_stats(REQUEST_LOG.load(spark, warehouse))


def requests_with_endpoint_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Enrich each request with its endpoint's mean and median response time."""
    return latency.with_endpoint_mean_and_median(
        REQUEST_LOG.load(spark, warehouse).drop("status_code")
    )


def approx_latency_percentiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return approximate p50, p95 and p99 response times per endpoint."""
    return latency.compute_approx_percentiles(REQUEST_LOG.load(spark, warehouse))


def custom_group_reduction(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each user's trimmed mean response time, excluding the fastest and slowest 10%."""
    requests = REQUEST_LOG.load(spark, warehouse)
    reducer = latency.two_phase_trimmed_mean()
    return latency.aggregate_latency_by_user(requests, reducer, "trimmed_mean_ms")
