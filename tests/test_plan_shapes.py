"""Check query plans for scalability: predicate pushdown, column pruning and minimal shuffles."""

import re

import pytest

from siftmill.plans.registry import QUERIES
from tests.comparing import executed_plans, get_physical_plan, shuffled_columns


@pytest.fixture
def plan(spark, warehouse):
    return lambda name: get_physical_plan(QUERIES[name](spark, warehouse))


@pytest.fixture
def all_plans(spark, warehouse):
    def capture_plans(name: str) -> list[str]:
        with executed_plans(spark) as plans:
            QUERIES[name](spark, warehouse).collect()
        return plans

    return capture_plans


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("slow_requests", 0),
        ("sales_cleaned", 0),
        ("orders_cleaned", 1),
        ("orders_never_resent", 1),
        ("customer_channel_sets", 1),
        ("product_version_history", 1),
        ("cdc_timestamp_blind_spots", 1),
        ("cdc_changelog_replay", 1),
    ],
)
def test_query_has_expected_shuffle_count_and_runs_in_jvm(all_plans, name, shuffles):
    plans = all_plans(name)
    columns_per_shuffle = [
        columns for plan in plans for columns in shuffled_columns(plan)
    ]
    date_only_shuffles = columns_per_shuffle.count(["snapshot_date"])
    assert len(columns_per_shuffle) - date_only_shuffles == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("access_cleaned", "page"),
        ("requests_with_endpoint_stats", "logged_at"),
        ("hr_data_issues", "work_date"),
    ],
)
def test_query_shuffles_aggregates_but_not_detail_rows(all_plans, name, column):
    columns_per_shuffle = [
        columns for plan in all_plans(name) for columns in shuffled_columns(plan)
    ]
    assert columns_per_shuffle and not any(
        column in columns for columns in columns_per_shuffle
    )


def test_change_detection_shuffles_only_keys_and_row_hashes(all_plans):
    hash_plan = next(
        plan for plan in all_plans("cdc_fingerprint_diff") if "sha2" in plan
    )
    expected_columns = [
        [f"product_id_{side}", f"_mark_{side}"] for side in ("old", "new")
    ]
    assert shuffled_columns(hash_plan) == expected_columns


def test_large_table_join_does_not_materialize_inputs_for_sizing(all_plans):
    assert len(all_plans("orders_with_list_price")) == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("slow_requests", "GreaterThan(response_time_ms,1000)"),
        ("orders_cleaned", "GreaterThan(quantity,0)"),
        ("cdc_summary", "EqualTo(snapshot_date,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


def test_deduplication_prunes_unused_columns(plan):
    assert "payment_method" not in plan("region_status_margins")


def test_log_line_regex_is_evaluated_once(plan):
    assert plan("anomaly_minutes").count("RLIKE") == 1


def test_json_document_is_parsed_once(plan):
    assert plan("normalized_orders").count('concat({"_envelope') == 1
