"""Distinct visitor counts from HyperLogLog sketches, which roll up without rescanning the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from siftmill.functions.times import truncate_timestamp
from siftmill.plans.access.cleaning import parse_valid_events, filter_successful_events
from siftmill.plans.results import JobResult, finish
from siftmill.sources.outputs import publish, write_table

# 2**14 registers take at most 16 kB and have a standard error of 0.8%.
REGISTER_BITS = 14


def build_hourly_sketches(events: DataFrame) -> DataFrame:
    """Return the exact ``event_count`` and an HLL sketch of ``users`` for each clock hour."""
    # Hash the IDs first because the sketch ignores empty strings.
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    return events.groupBy(
        truncate_timestamp("hour", "logged_at").alias("period_start")
    ).agg(
        count("*").alias("event_count"),
        hll_sketch_agg(user_hash, REGISTER_BITS).alias("users"),
    )


def estimate(sketches: DataFrame, grain: str) -> DataFrame:
    """Merge hourly sketches into event counts and distinct user estimates per ``hour`` or ``day``."""
    period = truncate_timestamp(grain, "period_start").alias("period_start")
    return sketches.groupBy(lit(grain).alias("grain"), period).agg(
        F.sum("event_count").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def run(log_df: DataFrame, output_path: str) -> JobResult:
    """Write hourly sketches of successful events and derive ``visitors`` from them."""
    events = filter_successful_events(parse_valid_events(log_df))
    sketches = write_table(
        build_hourly_sketches(events), f"{output_path}/hourly_sketches"
    )
    visitors = estimate(sketches, "hour").unionByName(estimate(sketches, "day"))
    outputs = {
        "hourly_sketches": sketches,
        **publish({"visitors": visitors}, output_path),
    }
    return finish("unique visitors", outputs)
