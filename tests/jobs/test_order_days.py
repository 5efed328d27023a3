from dataclasses import replace

import pytest

from siftmill.plans.orders import compact_dedup, daily
from siftmill.sources.store import Store
from siftmill.sources.tables import ORDER_FEED
from tests.builders import file_names, march_date, add_line_numbers, make_order
from tests.comparing import rows

FEED = [
    make_order("a", 1),
    make_order("b", 1, quantity=None),
    make_order("a", 2, quantity=2, status=None),
    make_order("b", 2, order_date="2025-03-01"),
    make_order("a", 4, quantity=-1),
    make_order("c", 4, order_date="2025-03-01", unit_price=None),
    make_order("c", 4, quantity=7),
]


@pytest.mark.parametrize(
    ("job", "output", "columns", "expected"),
    [
        (
            daily.upsert_orders,
            "orders",
            ["order_id", "line_no", "status", "first_feed_date"],
            [
                ("a", 3, None, march_date(1)),
                ("b", 4, "completed", march_date(2)),
                ("c", 7, "completed", march_date(4)),
            ],
        ),
        (
            daily.restate_days,
            "day_summary",
            [],
            [(march_date(1), "audio", 3, 2, 200, 200 / 3, march_date(4))],
        ),
        (
            compact_dedup.run,
            "kept_orders",
            ["order_id", "line_no"],
            [("a", 1), ("b", 4), ("c", 6)],
        ),
    ],
    ids=["upsert", "restatement", "compact_dedup"],
)
def test_incremental_load_recovers_from_crash_and_rejects_late_dates(
    spark, frame, tmp_path, caplog, crash_before_commit, job, output, columns, expected
):
    feed_df = frame(ORDER_FEED.ddl, add_line_numbers(FEED))
    state_dir = str(tmp_path)
    first_day = march_date(1)
    first_day_rows = rows(job(feed_df, state_dir, first_day)[output])
    assert len(first_day_rows) == 1

    with crash_before_commit():
        job(feed_df, state_dir)
    assert rows(job(feed_df, state_dir, first_day)[output]) == first_day_rows

    assert rows(job(feed_df, state_dir)[output], *columns) == expected
    files_before_rerun = file_names(tmp_path)
    rerun = job(
        frame(ORDER_FEED.ddl, add_line_numbers([*FEED, make_order("belated", 3)])),
        state_dir,
    )
    assert rows(rerun[output], *columns) == expected
    assert file_names(tmp_path) == files_before_rerun
    assert rerun.figures == {"dates_loaded": 0, "dates_refused": 1}
    assert "refused 2025-03-03" in caplog.text
    assert Store(spark, state_dir).version == 3


def test_upsert_keeps_one_row_per_id_and_rewrites_only_affected_partitions(
    spark, frame, tmp_path
):
    feed_df = frame(ORDER_FEED.ddl, add_line_numbers([*FEED, make_order("b", 5)]))
    state_dir = str(tmp_path)
    daily.upsert_orders(feed_df, state_dir, through=march_date(4))
    paths_before = Store(spark, state_dir).live_folders(daily.ORDERS)
    daily.upsert_orders(feed_df, state_dir)
    paths_after = Store(spark, state_dir).live_folders(daily.ORDERS)
    assert rows(spark.read.parquet(*paths_after), "order_id", "line_no") == [
        ("a", 3),
        ("b", 8),
        ("c", 7),
    ]
    assert [path[-10:] for path in paths_after if path not in paths_before] == [
        "2025-03-02"
    ]


def test_upsert_merges_only_stored_orders_matching_incoming_ids(
    frame, tmp_path, monkeypatch
):
    original_merge = daily.ORDERS.merge
    merge_inputs = []

    def merge_spy(versions_df):
        merge_inputs.append(rows(versions_df, "order_id"))
        return original_merge(versions_df)

    monkeypatch.setattr(daily, "ORDERS", replace(daily.ORDERS, merge=merge_spy))
    orders = [
        *(make_order(f"o{n}", 1) for n in range(30)),
        make_order("o7", 2),
        make_order("new", 2),
    ]
    stored_df = daily.upsert_orders(
        frame(ORDER_FEED.ddl, add_line_numbers(orders)), str(tmp_path)
    )["orders"]
    assert merge_inputs[1] == [("new",), ("o7",), ("o7",)]
    assert stored_df.count() == 31
    assert rows(stored_df.filter("order_id = 'o7'"), "line_no", "first_feed_date") == [
        (31, march_date(1))
    ]


def test_dedup_state_scales_by_adding_filters(spark, frame, tmp_path):
    orders = [make_order(f"o{n}", day) for day in (1, 2, 3) for n in range(10**day)]
    feed_df = frame(ORDER_FEED.ddl, add_line_numbers(orders))
    for day in (1, 2, 3):
        result = compact_dedup.run(feed_df, str(tmp_path), march_date(day))
    deduplicated_ids = rows(result["kept_orders"], "order_id")
    assert 997 <= len(deduplicated_ids) == len(set(deduplicated_ids))
    assert len(Store(spark, str(tmp_path)).progress["filters"]) == 3


def make_daily_orders(day: int, invalid_count: int, **overrides) -> list[dict]:
    return [
        make_order(f"o{n}", day, quantity=int(n >= invalid_count), **overrides)
        for n in range(20)
    ]


def test_quality_gate_blocks_failing_dates_and_reruns_overwrite_only_selected_partitions(
    frame, tmp_path, caplog
):
    def publish(orders: list[dict], first=None):
        return daily.publish_with_quality_gate(
            frame(ORDER_FEED.ddl, add_line_numbers(orders)), str(tmp_path), first
        )

    invalid_counts_by_day = {1: 1, 2: 2, 3: 3, 4: 0}
    result = publish(
        [
            row
            for day, count in invalid_counts_by_day.items()
            for row in make_daily_orders(day, count)
        ]
    )
    published = rows(result["category_summary"], "feed_date", "total_orders")
    assert published == [(march_date(1), 19), (march_date(2), 18), (march_date(4), 20)]
    assert rows(result["run_log"], "feed_date", "severity", "outcome")[1:3] == [
        (march_date(2), "WARNING", "published"),
        (march_date(3), "CRITICAL", "stopped"),
    ]
    assert "2025-03-02 has 10.0% invalid rows" in caplog.text
    files_before_rerun = file_names(tmp_path / "category_summary/feed_date=2025-03-01")

    corrected_orders = (
        make_daily_orders(1, 9) + make_daily_orders(2, 9) + make_daily_orders(3, 0)
    )
    result = publish(
        corrected_orders + make_daily_orders(4, 0, status="cancelled"),
        first=march_date(2),
    )
    published = rows(result["category_summary"], "feed_date", "total_orders")
    assert published == [(march_date(1), 19), (march_date(3), 20)]
    assert result["run_log"].count() == 4
    assert (
        file_names(tmp_path / "category_summary/feed_date=2025-03-01")
        == files_before_rerun
    )
