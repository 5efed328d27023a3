"""Boundary tests for queries, using small inputs and hand-computed expected results."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from siftmill.plans.access import queries as access
from siftmill.plans.applog import queries as applog
from siftmill.plans.catalogue import queries as catalogue
from siftmill.plans.documents import queries as documents
from siftmill.plans.gateway import queries as gateway
from siftmill.plans.orders import queries as orders
from siftmill.plans.sales import queries as sales
from siftmill.plans.staff import queries as staff
from siftmill.sources.tables import TABLES_BY_NAME
from tests.builders import march_date, add_line_numbers, make_order, make_product
from tests.comparing import rows


@pytest.fixture
def answer(spark, frame, tmp_path):
    """Provide a function that runs a query on the given tables and returns its sorted rows."""

    def run_query(query, **tables) -> list[tuple]:
        for name, records in tables.items():
            table = frame(TABLES_BY_NAME[name].ddl, records).toArrow()
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return rows(query(spark, str(tmp_path)))

    return run_query


def test_changelog_replay_excludes_first_snapshot_date_and_includes_last(answer):
    def make_change(
        change_id: int, product_id: str, action: str, time: str, **overrides
    ) -> dict:
        changed_at = dt.datetime.fromisoformat(f"2025-03-{time}")
        cdc_fields = {
            "change_id": change_id,
            "action": action,
            "changed_at": changed_at,
        }
        return make_product(product_id, 1, **cdc_fields, **overrides)

    snapshots = [
        make_product(key, day) for key in ("first", "last", "after") for day in (1, 3)
    ]
    changelog = [
        make_change(1, "first", "UPDATE", "01 23:59:59", price=1),
        make_change(2, "last", "UPDATE", "03 23:59:59", price=1, status=None),
        make_change(3, "after", "DELETE", "04 00:00:00"),
        make_change(4, "ghost", "INSERT", "02 00:00:00"),
    ]
    assert answer(
        catalogue.changelog_snapshot_reconcile,
        product_snapshots=[*snapshots, make_product("unlogged", 3)],
        product_change_log=changelog,
    ) == [
        ("ghost", "extra_in_replica", None, 4),
        ("last", "values_differ", "price,status", 2),
        ("unlogged", "missing_in_replica", None, None),
    ]


def test_timestamp_cdc_misses_change_when_updated_at_equals_previous_snapshot_date(
    answer,
):
    snapshots = [
        *[
            make_product(key, 2)
            for key in ("equal", "later", "unstamped", "gone", "steady")
        ],
        make_product("equal", 4, price=1, updated_at=march_date(2)),
        make_product("later", 4, price=1, updated_at=march_date(3)),
        make_product("unstamped", 4, updated_at=None),
        make_product("steady", 4),
        make_product("backdated", 4),
    ]
    assert answer(catalogue.cdc_timestamp_blind_spots, product_snapshots=snapshots) == [
        (march_date(4), "backdated", "INSERT", "stale_timestamp"),
        (march_date(4), "equal", "UPDATE", "stale_timestamp"),
        (march_date(4), "gone", "DELETE", "deleted"),
        (march_date(4), "unstamped", "UPDATE", "null_timestamp"),
    ]


def test_low_stock_alert_flags_ten_but_not_eleven_or_null(answer):
    stocks = {
        "a": (50, 10),
        "b": (3, 11),
        "c": (5, None),
        "d": (None, 0),
        "same": (2, 2),
    }
    snapshots = [
        make_product(key, day, stock=levels[day - 1])
        for key, levels in stocks.items()
        for day in (1, 2)
    ]
    snapshots += [make_product("gone", 1, stock=1), make_product("new", 2, stock=1)]
    assert answer(catalogue.cdc_stock_alert, product_snapshots=snapshots) == [
        ("a", "Kettle", 50, 10, True),
        ("b", "Kettle", 3, 11, False),
        ("c", "Kettle", 5, None, False),
        ("d", "Kettle", None, 0, True),
    ]


def test_mean_prices_fall_back_to_previous_values(answer):
    snapshots = [
        *[make_product(key, 1) for key in ("blanked", "cheaper", "moved")],
        make_product("blanked", 2, price=None, category=None),
        make_product("cheaper", 2, price=51),
        make_product("moved", 2, category="audio"),
        make_product("gone", 1, price=7),
        make_product("unpriced", 2, price=None),
        make_product("unsorted", 2, category=None),
    ]
    assert answer(catalogue.cdc_mean_price_crosstab, product_snapshots=snapshots) == [
        ("appliance", 7.0, None, None, 75.5),
        ("audio", None, None, None, 100.0),
    ]


def test_salary_trend_requires_five_distinct_join_dates(answer):
    def make_employee(
        id: int, department_id: int | None, day: int | None, salary: int | None
    ) -> dict:
        join_date = day and str(march_date(day))
        return {
            "id": id,
            "department_id": department_id,
            "join_date": join_date,
            "salary": salary,
        }

    training_rows = [make_employee(0, 5, day, 100 * day) for day in (1, 2, 3, 4, 5)]
    training_rows += [make_employee(0, 4, day, 100 * day) for day in (1, 2, 3, 4, 4)]
    to_impute = [(1, 5, 9), (2, 5, None), (3, 4, 9), (4, 6, 9), (5, None, 9)]
    body = json.dumps(
        {"data": training_rows + [make_employee(*row, None) for row in to_impute]}
    )
    responses = [
        (1, 1, "/api/departments", 1, 200, "{}"),
        (2, 1, "/api/employees", 1, 200, body),
    ]
    assert answer(staff.learned_salary_imputation, api_responses=responses) == [
        (1, 1, 5, pytest.approx(900), "trend"),
        (1, 2, 5, 300, "mean"),
        (1, 3, 4, 280, "mean"),
        (1, 4, 6, None, "none"),
        (1, 5, None, None, "none"),
    ]


def test_deduplicated_order_counts_on_feed_date_of_first_valid_line(answer):
    feed = [
        make_order("a", 2),
        make_order("a", 1),
        make_order("a", 1, quantity=0),
        make_order("b", 1, product_id="\t"),
    ]
    feed += [
        make_order("b", 2),
        make_order("b", 2),
        make_order("c", 3, unit_price=Decimal("-0.01")),
    ]
    assert answer(orders.order_run_counts, order_feed=add_line_numbers(feed)) == [
        (march_date(1), 3, 2, 1, 0),
        (march_date(2), 3, 0, 1, 2),
        (march_date(3), 1, 1, 0, 0),
    ]


def test_pivot_cell_is_zero_for_null_price_and_null_for_no_orders(answer):
    feed = [
        make_order("a", quantity=2),
        make_order("a", quantity=9),
        make_order("b", category="Audio"),
    ]
    feed += [
        make_order("c", category="manuals", unit_price=None),
        make_order("d", region=None),
    ]
    feed += [
        make_order("e", region="west", status="pending"),
        make_order("f", region="east", category=None),
    ]
    assert answer(orders.region_category_pivot, order_feed=add_line_numbers(feed)) == [
        ("north", 200.0, None, None, None, None, None, None, 0.0, 100.0)
    ]


def test_reports_conflicts_only_when_valid_duplicates_differ(answer):
    feed = [
        make_order("spelled"),
        make_order("spelled", order_date="2025-03-01 10:00:00"),
    ]
    feed += [
        make_order("changed"),
        make_order("changed", quantity=2),
        make_order("changed", region=None),
    ]
    feed += [make_order("spoilt"), make_order("spoilt", quantity=0), make_order("once")]
    assert answer(orders.order_resend_conflicts, order_feed=add_line_numbers(feed)) == [
        ("changed", 3, 3, 5, "quantity,region")
    ]


def test_latency_stats_for_single_request_and_even_request_count(answer):
    latencies = [("/one", 7), *[("/four", ms) for ms in (1, 1, 4, 10)], (None, 3)]
    requests = [
        {"endpoint": endpoint, "response_time_ms": ms} for endpoint, ms in latencies
    ]
    assert answer(gateway.endpoint_latency_spread, request_log=requests) == [
        ("/four", 4, 1, 10, 4.0, 2.5, pytest.approx(18**0.5)),
        ("/one", 1, 7, 7, 7.0, 7.0, None),
    ]


def test_removes_only_exact_duplicate_access_events(answer):
    distinct_rows = [
        (None, None, None, None, None, None),
        ("", None, None, None, None, None),
        ("u", "2025-03-01", "/", "View", 1, 200),
        ("u", "2025-03-01", "/", "view", 1, 200),
        ("u", "2025-03-01 00:00:00", "/", "view", 1, 200),
    ]
    assert (
        answer(access.access_distinct_rows, access_log=distinct_rows * 2)
        == distinct_rows
    )


def test_document_load_reports_skipped_and_duplicate_records(answer):
    bodies = [
        '{"orders": [{"order_id": "a"}, {"order_id": "a"}, {}, null, {"order_id": "A"}]}',
        '{"orders": [{"order_id": "a"}]}',
        '{"orders": [{"order_id": "a"}',
        "{}",
    ]
    assert answer(
        documents.order_document_issues, order_documents=list(enumerate(bodies, 1))
    ) == [
        ("missing_order_id", 1, None, 2),
        ("repeated_order_id", 2, "a", 3),
        ("unreadable_document", 3, None, 1),
    ]


def test_reports_reason_for_each_skipped_log_line(answer):
    request = "[INFO] server=s endpoint=/ method=GET status=200 response_time=1ms"
    reasons_by_line = {
        " \t": "blank",
        "Traceback (most recent call last):": "no_time",
        f"2025-02-29 10:00:00 {request}": "impossible_time",
        f"2025-03-01 10:00:00 {request[:-2]}": "malformed_fields",
    }
    log_lines = list(enumerate([*reasons_by_line, f"2024-02-29 23:59:59 {request}"]))
    actual = answer(applog.app_log_skipped_lines, app_log_lines=log_lines)
    assert actual == [
        (line_no, *entry) for line_no, entry in enumerate(reasons_by_line.items())
    ]


def test_quantity_overflow_raises_instead_of_dropping_row(answer):
    def make_line(quantity: int) -> tuple:
        return (
            1,
            1,
            "ORD-00000001",
            "p",
            "Kettle",
            "Food",
            str(quantity),
            "1",
            "2025-03-01",
            "c",
        )

    assert (
        answer(sales.validated_sales_cleaned, sales_raw=[make_line(2**63 - 1)])[0][4]
        == 2**63 - 1
    )
    assert answer(sales.validated_sales_cleaned, sales_raw=[make_line(-(2**64))]) == []
    with pytest.raises(Exception, match="does not fit 64 bits"):
        answer(sales.validated_sales_cleaned, sales_raw=[make_line(2**63)])
