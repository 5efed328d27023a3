"""Application log jobs that run on the ``app_log_lines`` table in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from siftmill.plans.applog import anomalies, parsing, reports
from siftmill.sources.files import rebalance_small_scan
from siftmill.sources.landing import as_lines, land
from siftmill.sources.tables import APP_LOG_LINES
from siftmill.workspace import scratch_path


def _load_log_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    return rebalance_small_scan(APP_LOG_LINES.load(spark, warehouse))


def app_log_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stage the lines as text files, run the log job and return the written server metrics."""
    source_path = land(APP_LOG_LINES.load(spark, warehouse), as_lines)
    return reports.run(spark, source_path, scratch_path(spark, "app-log"))[
        "server_metrics"
    ]


def app_log_parsed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write and return the table of parsed lines. Skipped lines are written separately."""
    return parsing.run(
        _load_log_lines(spark, warehouse), scratch_path(spark, "parsed")
    )["parsed"]


def app_log_skipped_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the lines excluded from the reports, each with its skip reason."""
    return parsing.skipped_lines(_load_log_lines(spark, warehouse))


def endpoint_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank endpoints by error count."""
    return reports.rank_endpoints_by_errors(
        reports.aggregate_log_totals(_load_log_lines(spark, warehouse), "endpoint")
    )


def anomaly_minutes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the minutes of the day with an error rate above 50%."""
    return reports.find_high_error_minutes(
        reports.aggregate_log_totals(_load_log_lines(spark, warehouse), "minute")
    )


def learned_log_anomalies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the minutes in which a server or endpoint deviated from its fitted baseline."""
    return anomalies.detect_anomalous_minutes(
        parsing.parse_requests(_load_log_lines(spark, warehouse))
    )
