"""Detect minutes in which a server or endpoint deviates from its own baseline.

A fixed error rate threshold misses a healthy endpoint that starts failing one call in five,
and fires whenever the only request in a minute fails. Instead, each server and endpoint gets
a fitted baseline (error rate, and mean and variance of log latency), and each minute is scored
against that baseline in standard deviations.

A low-traffic entity has too few requests per minute to reach significance. A weak signal is
still reported if the adjacent minutes, or the entity's peer group in that minute, confirm it.

Baselines are refitted without the suspect minutes so that outages do not skew them. Baselines
of low-traffic entities are smoothed toward the service-wide average.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expm1,
    greatest,
    hour,
    inline,
    least,
    lit,
    log,
    log1p,
    minute,
    signum,
    sqrt,
    struct,
    unix_date,
    when,
)

from siftmill.functions.base import concat_flag_names
from siftmill.functions.numbers import stable_sum, total
from siftmill.functions.times import truncate_timestamp
from siftmill.functions.web import is_error
from siftmill.operators.groups import with_group_stats
from siftmill.operators.joins import lookup_join
from siftmill.workspace import materialize, materialize_with_metrics

# Score thresholds for reporting a minute, excluding it from the refit, or seeking confirmation.
ALERT_SCORE = 4.0
SUSPECT_SCORE = 3.0
WEAK_SIGNAL_SCORE = 2.0

# A minute with at least this many requests is flagged only on its own score.
LOW_TRAFFIC_REQUESTS = 10

# Cap on a minute's mean latency z-score, so a single slow request cannot trigger an alert.
MAX_SLOWNESS = 3.0

# Weight of the service-wide prior, in requests, in each entity's error rate and latency.
ERROR_PRIOR_REQUESTS = 50.0
LATENCY_PRIOR_REQUESTS = 2.0

# Floor on the variance of log latency, so that a perfectly steady service may still vary by 10%.
MIN_VARIANCE = 0.01

_ENTITY_KEYS = ["scope", "entity"]
_SUM_COLUMNS = ("request_count", "error_count", "log_sum", "log_squares")


def aggregate_by_entity_minute(requests: DataFrame) -> DataFrame:
    """Aggregate requests, errors and log latency per minute for each server and each endpoint."""
    entities = [
        struct(lit(scope).alias("scope"), col(scope).alias("entity"))
        for scope in ("server", "endpoint")
    ]
    log_latency = log1p("response_time")
    return (
        requests.select(
            "logged_at", "status", "response_time", inline(array(*entities))
        )
        .groupBy(
            *_ENTITY_KEYS,
            truncate_timestamp("minute", "logged_at").alias("minute_start"),
        )
        .agg(
            F.count("*").alias("request_count"),
            count_if(is_error("status")).alias("error_count"),
            stable_sum(log_latency).alias("log_sum"),
            stable_sum(log_latency * log_latency).alias("log_squares"),
        )
    )


def fit_baselines(minute_stats: DataFrame, is_normal: Column) -> DataFrame:
    """Fit each entity's error rate and log latency mean and variance on its normal minutes."""
    entity_totals = minute_stats.groupBy(*_ENTITY_KEYS).agg(
        *[total(when(is_normal, col(name))).alias(name) for name in _SUM_COLUMNS]
    )
    entity_totals, service_totals = materialize_with_metrics(
        entity_totals, **{name: total(name) for name in _SUM_COLUMNS}
    )
    total_requests = max(service_totals["request_count"], 1)

    def smoothed_mean(name: str, prior_mean: float, prior_weight: float) -> Column:
        return (col(name) + prior_weight * prior_mean) / (
            col("request_count") + prior_weight
        )

    prior_error_rate = (service_totals["error_count"] + 0.5) / (total_requests + 1)
    mean = smoothed_mean(
        "log_sum", service_totals["log_sum"] / total_requests, LATENCY_PRIOR_REQUESTS
    )
    mean_square = smoothed_mean(
        "log_squares",
        service_totals["log_squares"] / total_requests,
        LATENCY_PRIOR_REQUESTS,
    )
    return entity_totals.select(
        *_ENTITY_KEYS,
        smoothed_mean("error_count", prior_error_rate, ERROR_PRIOR_REQUESTS).alias(
            "usual_error_rate"
        ),
        mean.alias("usual_log_mean"),
        greatest(mean_square - mean * mean, lit(MIN_VARIANCE)).alias(
            "usual_log_variance"
        ),
    )


def _anomaly_scores(agg_fn: Callable[[Column], Column]) -> Column:
    """Return a struct of ``errors`` and ``latency`` scores for the minutes summed by ``agg_fn``.

    Positive means worse than baseline. The error score is the signed root of the binomial deviance,
    which unlike a plain z-score remains reliable for small samples.
    """
    count = col("request_count")
    requests = agg_fn(count)
    errors = agg_fn(col("error_count"))
    expected_errors = agg_fn(count * col("usual_error_rate"))

    def deviance_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    deviance = 2 * (
        deviance_term(errors, expected_errors)
        + deviance_term(requests - errors, requests - expected_errors)
    )
    latency_z_score = (col("log_sum") / count - col("usual_log_mean")) / sqrt(
        "usual_log_variance"
    )
    weighted_z_sum = agg_fn(count * least(latency_z_score, lit(MAX_SLOWNESS)))
    return struct(
        (signum(errors - expected_errors) * sqrt(greatest(deviance, lit(0.0)))).alias(
            "errors"
        ),
        (weighted_z_sum / sqrt(requests)).alias("latency"),
    )


def score_minutes(minute_stats: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add scores for each minute (``own``), its five-minute window (``around``) and its ``peers``.

    An entity has at most one row per minute, so busy entities do not skew the window partitions.
    """
    with_baselines = lookup_join(minute_stats, baselines, _ENTITY_KEYS, "inner")
    peer_keys = ["scope", "minute_start"]
    minute_start = col("minute_start")
    epoch_minute = unix_date(minute_start.cast("date")).cast("bigint") * 1440
    epoch_minute += hour(minute_start) * 60 + minute(minute_start)
    five_minute_window = (
        Window.partitionBy(*_ENTITY_KEYS).orderBy(epoch_minute).rangeBetween(-2, 2)
    )
    return with_group_stats(
        with_baselines, peer_keys, _anomaly_scores(F.sum).alias("peers")
    ).withColumns(
        {
            "own": _anomaly_scores(lambda value: value),
            "around": _anomaly_scores(
                lambda value: F.sum(value).over(five_minute_window)
            ),
        }
    )


def _is_anomalous(metric: str, threshold: float) -> Column:
    """Check if the ``errors`` or ``latency`` score reaches ``threshold``, alone or by confirmation."""
    own_score = col("own")[metric]
    is_weak_signal = (col("request_count") < LOW_TRAFFIC_REQUESTS) & (
        own_score >= WEAK_SIGNAL_SCORE
    )
    is_confirmed = greatest(col("around")[metric], col("peers")[metric]) >= threshold
    return (own_score >= threshold) | (is_weak_signal & is_confirmed)


def detect_anomalous_minutes(
    requests: DataFrame, alert_score: float = ALERT_SCORE
) -> DataFrame:
    """Return the minutes in which an entity's errors or latency significantly exceed its baseline."""
    minute_stats = materialize(aggregate_by_entity_minute(requests))
    initial_scores = score_minutes(minute_stats, fit_baselines(minute_stats, lit(True)))
    is_normal = ~(
        _is_anomalous("errors", SUSPECT_SCORE) | _is_anomalous("latency", SUSPECT_SCORE)
    )
    scored = score_minutes(minute_stats, fit_baselines(initial_scores, is_normal))
    alerts = {
        metric: _is_anomalous(metric, alert_score) for metric in ("errors", "latency")
    }
    return scored.filter(alerts["errors"] | alerts["latency"]).select(
        *_ENTITY_KEYS,
        "minute_start",
        concat_flag_names(alerts).alias("reason"),
        "request_count",
        "error_count",
        (col("error_count") / col("request_count")).alias("error_rate"),
        "usual_error_rate",
        col("own.errors").alias("error_score"),
        expm1(col("log_sum") / col("request_count")).alias("typical_response_time"),
        expm1("usual_log_mean").alias("usual_response_time"),
        col("own.latency").alias("latency_score"),
    )
