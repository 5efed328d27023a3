"""Per-minute error rates from the application log stream."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from siftmill.functions.numbers import total
from siftmill.functions.times import truncate_timestamp
from siftmill.functions.web import is_error
from siftmill.plans.applog.parsing import with_parsed_fields
from siftmill.plans.applog.reports import ALERT_PERCENT, error_percent
from siftmill.sources.outputs import publish
from siftmill.sources.store import Commit, Store, StoredTable
from siftmill.sources.text import stream_lines
from siftmill.streaming.runner import StreamConfig, start_stream

# Map-side aggregation means only a few rows per minute reach the state store. Each state
# partition writes a file on every batch, so thousands of partitions would only add overhead.
STATE_PARTITIONS = 4


def _latest_counts(rows: DataFrame) -> DataFrame:
    """Return the latest counts per window by taking the maximum, since counts never decrease."""
    max_counts = [F.max(name).alias(name) for name in ("request_count", "error_count")]
    return rows.groupBy("window_start").agg(*max_counts)


# Unparseable lines are counted in the row with a null ``window_start``.
MINUTE_COUNTS = StoredTable(
    "minutes",
    "window_start TIMESTAMP_NTZ, request_count BIGINT, error_count BIGINT",
    _latest_counts,
)


def windows(store: Store, alert_percent: float = ALERT_PERCENT) -> DataFrame:
    """Return the current counts, error rate and alert flag per minute, including the latest."""
    windows_df = (
        store.read(MINUTE_COUNTS)
        .dropna(subset=["window_start"])
        .select("*", error_percent())
    )
    return windows_df.withColumn("is_alert", col("error_rate") > alert_percent)


def start(
    spark: SparkSession,
    source: str,
    output: str,
    alert_percent: float = ALERT_PERCENT,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Start a log stream that updates ``windows``, ``alerts`` and the ``skipped`` line count.

    There is no watermark, so late lines are always counted in their event-time window. State
    grows by one small row per minute, about half a million rows a year regardless of traffic.
    """
    counts_df = (
        with_parsed_fields(stream_lines(spark, source, **pace.source_options))
        .groupBy(truncate_timestamp("minute", "logged_at").alias("window_start"))
        .agg(
            count("*").alias("request_count"),
            count_if(is_error("status")).alias("error_count"),
        )
    )

    def process_batch(updated_counts_df: DataFrame, commit: Commit) -> None:
        commit.rewrite_with(MINUTE_COUNTS, updated_counts_df)

    def refresh_reports(store: Store) -> None:
        windows_df = windows(store, alert_percent)
        unparsed_df = store.read(MINUTE_COUNTS).filter(col("window_start").isNull())
        skipped_df = unparsed_df.agg(total("request_count").alias("skipped_lines"))
        publish(
            {
                "windows": windows_df,
                "alerts": windows_df.filter("is_alert"),
                "skipped": skipped_df,
            },
            output,
        )

    pace = replace(pace, state_partitions=pace.state_partitions or STATE_PARTITIONS)
    return start_stream(
        counts_df, output, process_batch, pace, refresh_reports, output_mode="update"
    )
