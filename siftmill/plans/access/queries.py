"""Page event jobs that run on the ``access_log`` table in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from siftmill.plans.access import cleaning, duration_model, reports, visitors
from siftmill.sources.delimited import ROUND_TRIP_DIALECT
from siftmill.sources.landing import land
from siftmill.sources.tables import ACCESS_LOG
from siftmill.workspace import scratch_path


def access_cleaned(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return successful page events, imputing missing durations with the median per action."""
    return cleaning.clean_events(ACCESS_LOG.load(spark, warehouse))


def access_distinct_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the raw log with exact duplicates removed."""
    return ACCESS_LOG.load(spark, warehouse).distinct()


def hourly_access_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return page accesses, distinct users and mean duration per hour of day."""
    return reports.hourly_report(
        reports.aggregate_by_user_hour(access_cleaned(spark, warehouse))
    )


def access_log_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay the log as CSV through the access job and return the written user summary."""
    input_path = land(ACCESS_LOG.load(spark, warehouse))
    return reports.run(
        spark, input_path, scratch_path(spark, "access"), ROUND_TRIP_DIALECT
    )["user_summary"]


def approx_unique_visitors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return approximate distinct user counts per clock hour and per day."""
    log_df = ACCESS_LOG.load(spark, warehouse)
    return visitors.run(log_df, scratch_path(spark, "visitors"))["visitors"]


def approx_median_imputation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Impute missing durations with an approximate median and return the summary per action."""
    log_df = ACCESS_LOG.load(spark, warehouse)
    return cleaning.run_approx_median_imputation(log_df, scratch_path(spark, "filled"))[
        "fills"
    ]


def learned_duration_imputation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the latest day's events with durations predicted from earlier days."""
    return duration_model.run_holdout_evaluation(ACCESS_LOG.load(spark, warehouse))[
        "predictions"
    ]
