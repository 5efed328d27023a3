"""Exact and approximate (sketch-based) latency statistics."""

from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, stddev_samp

from siftmill.operators.custom import (
    GroupReducer,
    ValueChunk,
    SortedValues,
    reduce_groups,
    reduce_values,
)
from siftmill.operators.groups import exact_mean_and_median
from siftmill.operators.joins import lookup_join

LATENCY_COLUMN = "response_time_ms"


def compute_latency_stats(requests: DataFrame) -> DataFrame:
    """Compute latency min, max, mean, exact median and sample standard deviation per endpoint."""
    valid_requests = requests.dropna(subset=["endpoint"])
    base_stats = valid_requests.groupBy("endpoint").agg(
        F.count("*").alias("request_count"),
        F.min(LATENCY_COLUMN).alias("min_ms"),
        F.max(LATENCY_COLUMN).alias("max_ms"),
        stddev_samp(LATENCY_COLUMN).alias("stddev_ms"),
    )
    mean_and_median = exact_mean_and_median(
        valid_requests, LATENCY_COLUMN, ["endpoint"]
    ).toDF("endpoint", "mean_ms", "median_ms")
    return base_stats.join(mean_and_median, "endpoint").select(
        "endpoint",
        "request_count",
        "min_ms",
        "max_ms",
        "mean_ms",
        "median_ms",
        "stddev_ms",
    )


def with_endpoint_mean_and_median(requests: DataFrame) -> DataFrame:
    """Add the endpoint's mean and exact median latency to each request (null if no endpoint)."""
    mean_and_median = exact_mean_and_median(
        requests.dropna(subset=["endpoint"]), LATENCY_COLUMN, ["endpoint"]
    )
    endpoint_stats = mean_and_median.toDF(
        "endpoint", "endpoint_mean_ms", "endpoint_median_ms"
    )
    return lookup_join(requests, endpoint_stats, ["endpoint"])


def compute_approx_percentiles(
    requests: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per endpoint, with relative rank error ``1 / accuracy``."""
    percents = 50, 95, 99
    percentiles = percentile_approx(
        LATENCY_COLUMN, [percent / 100 for percent in percents], accuracy
    )
    return (
        requests.dropna(subset=["endpoint"])
        .groupBy("endpoint")
        .agg(
            F.count("*").alias("request_count"),
            *[
                percentiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(percents)
            ],
        )
    )


def trimmed_mean(values: SortedValues, trim_percent: int = 10) -> float:
    """Return the mean after trimming ``trim_percent`` percent of rows (rounded down) per tail."""
    trim_count = len(values) * trim_percent // 100
    return sum(islice(values, trim_count, len(values) - trim_count)) / (
        len(values) - 2 * trim_count
    )


def two_phase_trimmed_mean(trim_percent: int = 10) -> GroupReducer:
    """Build ``trimmed_mean`` as a partial and final aggregation, so a group can span tasks."""

    def aggregate_chunk(chunk: ValueChunk) -> tuple[int, int]:
        start = chunk.group_rows * trim_percent // 100
        end = chunk.group_rows - start
        partial_sum = 0
        row_count = 0
        offset = chunk.rows_before
        for value, count in zip(chunk.values, chunk.counts):
            overlap = max(0, min(offset + count, end) - max(offset, start))
            partial_sum = partial_sum + value * overlap
            row_count = row_count + overlap
            offset = offset + count
        return partial_sum, row_count

    def merge_partials(partials: list[tuple[int, int]]) -> float:
        partial_sums, row_counts = zip(*partials)
        return sum(partial_sums) / sum(row_counts)

    return GroupReducer(aggregate_chunk, merge_partials, "double")


def aggregate_latency_by_user(
    requests: DataFrame,
    reducer: Callable[[SortedValues], float] | GroupReducer,
    output_column: str,
) -> DataFrame:
    """Count each user's requests and aggregate their response times with ``reducer``.

    A plain function receives all of a user's values in one task. A ``GroupReducer`` handles
    skew by splitting a high-volume user across several tasks.
    """
    valid_requests = requests.dropna(subset=["user_id"])
    if isinstance(reducer, GroupReducer):
        aggregated = reduce_groups(
            valid_requests, ["user_id"], LATENCY_COLUMN, reducer, output_column
        )
    else:
        aggregated = reduce_values(
            valid_requests,
            ["user_id"],
            LATENCY_COLUMN,
            reducer,
            "double",
            output_column,
        )
    return aggregated.withColumnRenamed("group_rows", "request_count")
