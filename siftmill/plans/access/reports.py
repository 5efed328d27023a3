"""Activity reports per user and per hour of day.

Both reports roll up the same user-hour aggregates, so the events are shuffled only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from siftmill.functions.numbers import safe_divide, rounded_ratio, total, wide_sum
from siftmill.plans.access.cleaning import clean_events
from siftmill.plans.results import JobResult, finish
from siftmill.sources.delimited import Dialect, read_csv
from siftmill.sources.outputs import publish
from siftmill.sources.tables import ACCESS_LOG
from siftmill.workspace import materialize, materialize_as_table


def aggregate_by_user_hour(events: DataFrame) -> DataFrame:
    """Aggregate cleaned events by user and hour.

    Durations are summed in half seconds, which represent any median of whole seconds exactly.
    """
    return events.groupBy("user_id", "hour").agg(
        count("page").alias("pages"),
        count_if(col("action") == "view").alias("views"),
        count_if(col("action") == "purchase").alias("purchases"),
        count("duration_sec").alias("timed"),
        wide_sum((col("duration_sec") * 2).cast("bigint")).alias("half_seconds"),
    )


def user_summary(user_hour_totals: DataFrame) -> DataFrame:
    """Return each user's page views, total duration across all actions, and purchase flag."""
    return (
        user_hour_totals.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(
            F.sum("views").alias("total_views"),
            safe_divide(total("half_seconds"), lit(2)).alias("total_duration"),
            (F.sum("purchases") > 0).alias("has_purchased"),
        )
    )


def hourly_report(user_hour_totals: DataFrame) -> DataFrame:
    """Return page accesses, exact distinct users and mean duration per hour of day."""
    return user_hour_totals.groupBy("hour").agg(
        F.sum("pages").alias("access_count"),
        count("user_id").alias("unique_users"),
        rounded_ratio(F.sum("half_seconds"), F.sum("timed") * 2, 1).alias(
            "avg_duration"
        ),
    )


def run(
    spark: SparkSession, input_path: str, output_path: str, dialect: Dialect = Dialect()
) -> JobResult:
    """Clean a CSV access log, and write ``user_summary`` and ``hourly_report``."""
    events = materialize_as_table(read_csv(spark, input_path, ACCESS_LOG, dialect))
    user_hour_totals = materialize(aggregate_by_user_hour(clean_events(events)))
    results = {
        "user_summary": user_summary(user_hour_totals),
        "hourly_report": hourly_report(user_hour_totals),
    }
    return finish("access log", publish(results, output_path))
