"""Test approximate and model-based results against exact values computed on the full dataset."""

import bisect
import datetime as dt
import math
import random
import statistics
from collections import defaultdict
from pathlib import Path

import pytest

from siftmill.plans.access import duration_model
from siftmill.plans.access import queries as access
from siftmill.plans.access.check_sql import VALID_EVENTS
from siftmill.plans.access.cleaning import run_approx_median_imputation
from siftmill.plans.applog import anomalies
from siftmill.plans.applog.parsing import parse_requests
from siftmill.plans.applog.queries import learned_log_anomalies
from siftmill.plans.gateway.queries import approx_latency_percentiles
from siftmill.plans.orders import compact_dedup
from siftmill.plans.orders.check_sql import ORDER_CTES
from siftmill.sources.tables import ACCESS_LOG, APP_LOG_LINES, ORDER_FEED
from tests.comparing import connect, rows

SUCCESSFUL_EVENTS = f"(FROM ({VALID_EVENTS}) WHERE status_code < 400)"
REQUESTS_DDL = "logged_at TIMESTAMP_NTZ, server STRING, endpoint STRING, status INT, response_time BIGINT"


@pytest.fixture(params=["warehouse", "awkward_warehouse"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(warehouse_dir: str, sql: str) -> list[tuple]:
    with connect(warehouse_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    sql = (
        "SELECT endpoint, list_sort(list(response_time_ms)) FROM request_log GROUP BY 1"
    )
    latencies_by_endpoint = dict(run_reference_query(tables, sql))
    actual = rows(approx_latency_percentiles(spark, tables))
    assert {row[0] for row in actual} == set(latencies_by_endpoint) - {None}
    for endpoint, count, *estimates in actual:
        latencies = latencies_by_endpoint[endpoint]
        assert count == len(latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in latencies
            assert bisect.bisect_left(latencies, estimate) <= (quantile + 0.002) * count
            assert (
                bisect.bisect_right(latencies, estimate) >= (quantile - 0.002) * count
            )


def test_hourly_and_daily_visitor_estimates_are_within_tolerance(spark, tables):
    actual = {
        row[:2]: row[2:] for row in rows(access.approx_unique_visitors(spark, tables))
    }
    for grain in ("hour", "day"):
        sql = f"""SELECT date_trunc('{grain}', logged_at)::TIMESTAMP, count(*),
            count(DISTINCT user_id) FROM {SUCCESSFUL_EVENTS} GROUP BY 1"""
        for start, event_count, user_count in run_reference_query(tables, sql):
            assert actual.pop((grain, start)) == (
                event_count,
                pytest.approx(user_count, rel=0.03),
            )
    assert not actual


def test_approx_median_imputation_fills_only_nulls(spark, tables, tmp_path):
    events = run_reference_query(
        tables, f"SELECT action, duration_sec FROM ({VALID_EVENTS})"
    )
    result = run_approx_median_imputation(ACCESS_LOG.load(spark, tables), str(tmp_path))
    medians = {}
    for action, non_null_count, null_count, imputed_count, median in rows(
        result["fills"]
    ):
        observed = [
            seconds
            for name, seconds in events
            if name == action and seconds is not None
        ]
        assert (non_null_count, null_count) == (
            len(observed),
            events.count((action, None)),
        )
        assert imputed_count == (null_count if observed else 0)
        assert (median is None) == (not observed)
        assert max(
            sum(n < median for n in observed), sum(n > median for n in observed)
        ) <= 0.51 * len(observed)
        medians[action] = median
    assert set(medians) == {action for action, _ in events} - {None}
    expected = [
        (name, medians.get(name) if n is None else float(n)) for name, n in events
    ]
    actual = rows(result["events"], "action", "duration_sec")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_compact_dedup_removes_all_duplicates_with_few_false_positives(
    spark, tables, tmp_path
):
    result = compact_dedup.run(ORDER_FEED.load(spark, tables), str(tmp_path))
    valid = run_reference_query(
        tables,
        f"WITH {ORDER_CTES} SELECT order_id, feed_date FROM valid ORDER BY 2 DESC",
    )
    first_seen_dates = dict(valid)
    deduped = rows(result["kept_orders"], "order_id", "feed_date")
    assert (
        len(deduped) == len(dict(deduped))
        and dict(deduped).items() <= first_seen_dates.items()
    )
    for day, valid_count, deduped_count, dropped_count in rows(result["day_counts"]):
        new_count = list(first_seen_dates.values()).count(day)
        assert (
            valid_count
            == deduped_count + dropped_count
            == sum(date == day for _, date in valid)
        )
        assert new_count - max(3, new_count / 100) <= deduped_count <= new_count


def test_duration_model_outperforms_median_baseline_on_holdout_day(spark, warehouse):
    result = duration_model.run_holdout_evaluation(ACCESS_LOG.load(spark, warehouse))
    holdout = [
        row for row in result["predictions"].collect() if row.duration_sec is not None
    ]
    (holdout_date,) = {row.logged_at.date() for row in holdout}
    training_durations = defaultdict(list)
    sql = f"SELECT action, duration_sec FROM {SUCCESSFUL_EVENTS} WHERE logged_at < '{holdout_date}'"
    for action, seconds in run_reference_query(
        warehouse, f"{sql} AND duration_sec IS NOT NULL"
    ):
        for group in {action, None}:
            training_durations[group].append(seconds)
    medians = {
        action: statistics.median(values)
        for action, values in training_durations.items()
    }

    def mean_absolute_log_error(predict) -> float:
        residuals = [
            math.log1p(predict(row)) - math.log1p(row.duration_sec) for row in holdout
        ]
        return statistics.fmean(map(abs, residuals))

    model_error = mean_absolute_log_error(lambda row: row.predicted_duration)
    median_error = mean_absolute_log_error(
        lambda row: medians.get(row.action, medians[None])
    )
    assert model_error <= 0.9 * median_error
    expected = {"model_error": model_error, "median_error": median_error}
    assert result.figures == pytest.approx(expected, rel=0.005)


def test_holdout_durations_do_not_leak_into_model(frame):
    def get_predictions(holdout_seconds: int) -> list[tuple]:
        training_rows = [
            ("u", "2025-03-01", "/guides/1", "view", seconds, 200)
            for seconds in (0, 9, 99)
        ]
        page_actions = [
            ("/guides/2", "view"),
            ("/unseen", "view"),
            (None, "unseen"),
            (None, None),
        ]
        holdout_rows = [
            ("u", "2025-03-02", *pair, holdout_seconds, 200) for pair in page_actions
        ]
        result = duration_model.run_holdout_evaluation(
            frame(ACCESS_LOG.ddl, training_rows + holdout_rows)
        )
        return [row.predicted_duration for row in result["predictions"].collect()]

    assert (
        get_predictions(1) == get_predictions(10**6) == pytest.approx([9] * 4, rel=0.01)
    )


def test_detects_injected_anomalies_and_ignores_baseline_behaviour(frame):
    """High baseline error rate (``/fragile``) or latency (``/heavy``) must not be flagged."""
    rng = random.Random(11)
    start = dt.datetime(2025, 3, 1)
    baselines = {"/steady": (0.01, 50), "/fragile": (0.55, 50), "/heavy": (0.01, 3000)}
    incidents = {("/steady", 30): (0.35, 50), ("/heavy", 70): (0.01, 9000)}
    incidents |= {("/steady", minute): (1.0, 50) for minute in range(100, 120)}
    requests = []
    for minute in range(200):
        for endpoint, baseline in baselines.items():
            error_rate, median_ms = incidents.get((endpoint, minute), baseline)
            for _ in range(40):
                status = 500 if rng.random() < error_rate else 200
                latency_ms = round(median_ms * rng.lognormvariate(0, 0.5))
                requests.append(
                    (
                        start + dt.timedelta(minutes=minute),
                        "s1",
                        endpoint,
                        status,
                        latency_ms,
                    )
                )

    anomalies_df = anomalies.detect_anomalous_minutes(
        frame(REQUESTS_DDL, requests)
    ).filter("scope = 'endpoint'")

    assert rows(anomalies_df, "entity", "minute_start", "reason") == [
        (
            endpoint,
            start + dt.timedelta(minutes=minute),
            "errors" if ms == 50 else "latency",
        )
        for (endpoint, minute), (_, ms) in sorted(incidents.items())
    ]


def test_single_failure_is_flagged_only_with_concurrent_or_consecutive_failures(frame):
    start = dt.datetime(2025, 3, 1)
    concurrent_failures = [(f"s{i}", 50) for i in range(8)]
    consecutive_failures = [("s0", minute) for minute in range(100, 105)]
    isolated_failures = [(f"s{i}", 120 + 9 * i) for i in range(8)]
    failures = {*concurrent_failures, *consecutive_failures, *isolated_failures}
    requests = [
        (
            start + dt.timedelta(minutes=n),
            server,
            "/",
            500 if (server, n) in failures else 200,
            50,
        )
        for server, _ in concurrent_failures
        for n in range(200)
    ]

    anomalies_df = anomalies.detect_anomalous_minutes(
        frame(REQUESTS_DDL, requests)
    ).filter("scope = 'server'")

    assert rows(anomalies_df, "entity", "minute_start") == [
        (server, start + dt.timedelta(minutes=minute))
        for server, minute in sorted(concurrent_failures + consecutive_failures)
    ]


def test_sample_log_anomalies_exceed_baseline(spark, warehouse):
    detected = learned_log_anomalies(spark, warehouse).collect()
    assert {row.scope for row in detected} == {"server", "endpoint"}
    for row in detected:
        assert "errors" not in row.reason or row.error_rate > 3 * row.usual_error_rate
        assert (
            "latency" not in row.reason
            or row.typical_response_time > row.usual_response_time
        )


def test_detects_outages_in_larger_sample_log(spark, warehouse):
    """Every service-wide outage must be detected.

    A few server or endpoint outages may be missed, as five failures in eight can occur by chance.
    """
    larger_warehouse = str(Path(warehouse).with_name("sf0.1"))
    error_flags = defaultdict(list)
    for request in parse_requests(
        APP_LOG_LINES.load(spark, larger_warehouse)
    ).collect():
        minute = request.logged_at.replace(second=0)
        for entity in (None, request.server, request.endpoint):
            error_flags[entity, minute].append(request.status >= 400)
    outages = {
        key
        for key, flags in error_flags.items()
        if len(flags) >= 8 and 2 * sum(flags) > len(flags)
    }
    service_outage_minutes = {minute for entity, minute in outages if entity is None}
    entity_outages = {(entity, minute) for entity, minute in outages if entity}

    detected = rows(
        learned_log_anomalies(spark, larger_warehouse), "entity", "minute_start"
    )
    assert service_outage_minutes and service_outage_minutes <= {
        minute for _, minute in detected
    }
    assert len(entity_outages & set(detected)) >= 0.95 * len(entity_outages) > 0
