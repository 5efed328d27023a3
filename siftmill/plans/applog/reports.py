"""Error and response time reports per server, per endpoint and per minute of the day.

An error is a status of 400 or above, regardless of log level.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from siftmill.functions.numbers import rounded_ratio, total, wide_sum
from siftmill.functions.times import format_hour_minute
from siftmill.functions.web import is_error
from siftmill.operators.ordering import with_rank
from siftmill.plans.applog.parsing import is_parsed, with_parsed_fields
from siftmill.plans.results import JobResult, finish
from siftmill.sources.outputs import publish
from siftmill.sources.text import read_lines
from siftmill.workspace import materialize_with_metrics

ALERT_PERCENT = 50


def aggregate_log_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate in one pass, with a grouping set per key (``server``, ``endpoint`` or ``minute``).

    Each row has one key populated and the others null. Skipped lines have ``is_parsed`` false.
    """
    requests = with_parsed_fields(lines).withColumns(
        {"is_parsed": is_parsed(), "minute": format_hour_minute("logged_at")}
    )
    return requests.groupingSets(
        [["is_parsed", key] for key in keys], "is_parsed", *keys
    ).agg(
        F.count("*").alias("request_count"),
        count_if(is_error("status")).alias("error_count"),
        wide_sum("response_time").alias("total_time"),
    )


def _filter_totals_by_key(totals: DataFrame, key: str) -> DataFrame:
    return totals.filter(col("is_parsed") & col(key).isNotNull())


def error_percent() -> Column:
    """Return ``error_count`` as a percentage of ``request_count``, rounded to one decimal place."""
    return rounded_ratio(col("error_count") * 100, "request_count", 1).alias(
        "error_rate"
    )


def _avg_response_time() -> Column:
    return rounded_ratio("total_time", "request_count", 1).alias("avg_response_time")


def server_metrics(totals: DataFrame) -> DataFrame:
    """Compute request count, error count, error rate and mean response time per server."""
    request_count = col("request_count").alias("total_requests")
    return _filter_totals_by_key(totals, "server").select(
        "server", request_count, "error_count", error_percent(), _avg_response_time()
    )


def rank_endpoints_by_errors(totals: DataFrame) -> DataFrame:
    """Return request count and mean response time per endpoint, ranked by error count."""
    request_count = col("request_count").alias("total_request")
    endpoints = _filter_totals_by_key(totals, "endpoint").select(
        "endpoint", request_count, "error_count", _avg_response_time()
    )
    return with_rank(endpoints, "error_count", "error_rank")


def find_high_error_minutes(
    totals: DataFrame, alert_percent: float = ALERT_PERCENT
) -> DataFrame:
    """Return minutes of the day, across all days, whose rounded error rate exceeds the threshold."""
    minute_stats = _filter_totals_by_key(totals, "minute").select(
        "minute", "request_count", "error_count", error_percent()
    )
    return minute_stats.filter(col("error_rate") > alert_percent)


def run(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    alert_percent: float = ALERT_PERCENT,
) -> JobResult:
    """Read text logs and write ``server_metrics``, ``endpoint_report`` and ``anomaly_minutes``."""
    keys = "server", "endpoint", "minute"
    totals, metrics = materialize_with_metrics(
        aggregate_log_totals(read_lines(spark, source_path), *keys),
        parsed_lines=total(when(col("is_parsed"), col("request_count"))),
        skipped_lines=total(when(~col("is_parsed"), col("request_count"))),
    )
    results = {
        "server_metrics": server_metrics(totals),
        "endpoint_report": rank_endpoints_by_errors(totals).orderBy(
            "error_rank", "endpoint"
        ),
        "anomaly_minutes": find_high_error_minutes(totals, alert_percent).orderBy(
            "minute"
        ),
    }
    line_counts = {name: count // len(keys) for name, count in metrics.items()}
    return finish("application log", publish(results, output_path), **line_counts)
