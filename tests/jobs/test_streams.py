import datetime as dt
import json
import os
import shutil
from functools import partial
from unittest.mock import patch

import pytest

from siftmill.plans.orders import load_test
from siftmill.sources.files import list_files
from siftmill.streaming import (
    changelog,
    documents,
    error_windows,
    inbox,
    orders,
    queries,
)
from siftmill.streaming.runner import StreamConfig, open_store
from tests.builders import (
    add_line_numbers,
    make_order,
    read_rows,
    write_rows,
    write_text,
)
from tests.comparing import rows


def backdate_file(path: str) -> str:
    """Backdate a file by 30 days to simulate a backfill with preserved timestamps."""
    month_ago = (dt.datetime.now() - dt.timedelta(days=30)).timestamp()
    os.utime(path, (month_ago, month_ago))
    return path


@pytest.fixture
def catch_up(spark, tmp_path):
    """Run a stream from ``in`` to ``out`` over all available files and return its store."""

    def run(start_stream, **options):
        start_stream(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", **options
        ).awaitTermination()
        return open_store(spark, f"{tmp_path}/out")

    return run


@pytest.mark.parametrize("forget_after", [None, "14 days"])
def test_deduplicates_orders_across_crash_recovery(
    tmp_path, catch_up, crash_before_commit, forget_after
):
    start_stream = partial(orders.start_dedup, forget_after=forget_after)
    feed = add_line_numbers(
        [
            make_order("a", quantity=0),
            make_order("b"),
            make_order("a"),
            make_order("b"),
            make_order("a"),
        ]
    )
    write_rows(tmp_path / "in/1.csv", feed[:2])
    catch_up(start_stream)
    backdate_file(write_rows(tmp_path / "in/2.csv", feed[:1:-1]))
    with crash_before_commit():
        catch_up(start_stream)
    accepted_df = catch_up(start_stream).read(orders.ACCEPTED_ORDERS)
    assert rows(accepted_df, "order_id", "line_no") == [("a", 3), ("b", 2)]


def test_replaying_committed_batch_is_idempotent(tmp_path, catch_up):
    write_rows(
        tmp_path / "in/1.csv",
        add_line_numbers([make_order("a"), make_order("b", status="cancelled")]),
    )
    with patch.object(orders, "publish", side_effect=OSError("simulated outage")):
        with pytest.raises(Exception, match="simulated outage"):
            catch_up(orders.start_running_totals)
    store = catch_up(orders.start_running_totals)
    assert store.version == 1
    assert rows(orders.running_totals(store))[0] == (
        "category",
        "audio",
        2,
        1,
        1,
        1,
        100.0,
    )
    assert read_rows(tmp_path / "out/region_summary")[0]["cancelled_rate"] == "0.5"

    backdate_file(
        write_rows(
            tmp_path / "in/2.csv",
            add_line_numbers([make_order("a"), make_order("c")], 3),
        )
    )
    catch_up(orders.start_running_totals)
    assert read_rows(tmp_path / "out/region_summary")[0]["total_all"] == "3"


def test_late_events_update_window_and_retract_alert(tmp_path, catch_up):
    def make_log_line(timestamp: str, status: int) -> str:
        return f"{timestamp} [INFO] server=s endpoint=/ method=GET status={status} response_time=1ms\n"

    write_text(
        tmp_path / "in/1.log",
        make_log_line("2025-03-01 09:00:10", 500) + "made-up junk\n",
    )
    write_text(tmp_path / "in/2.log", make_log_line("2025-03-20 12:00:00", 200))
    catch_up(error_windows.start)
    assert [row["error_rate"] for row in read_rows(tmp_path / "out/alerts")] == [
        "100.0"
    ]

    backdate_file(
        write_text(
            tmp_path / "in/3.log", make_log_line("2025-03-01 09:00:59", 200) + "\n"
        )
    )
    with patch.object(
        error_windows, "publish", side_effect=OSError("simulated outage")
    ):
        with pytest.raises(Exception, match="simulated outage"):
            catch_up(error_windows.start)
    assert rows(error_windows.windows(catch_up(error_windows.start))) == [
        (dt.datetime(2025, 3, 1, 9), 2, 1, 50.0, False),
        (dt.datetime(2025, 3, 20, 12), 1, 0, 0.0, False),
    ]
    assert read_rows(tmp_path / "out/alerts") == []
    assert read_rows(tmp_path / "out/skipped") == [{"skipped_lines": "2"}]


def test_stale_changes_do_not_overwrite_or_restore_rows(spark, tmp_path, catch_up):
    header = "change_id,product_id,action,changed_at,product_name,category,price,stock,status\n"
    batches = [
        "9,gone,DELETE,2025-03-01,,,,,\n8,kept,UPDATE,2025-03-01,New,,,,\n",
        "1,gone,INSERT,2025-03-02,Old,,,,\n2,kept,DELETE,2025-03-02,,,,,\n",
        "8,kept,UPDATE,2025-03-01,New,,,,\n",
    ]
    for batch_id, batch in enumerate(batches):
        path = write_text(tmp_path / f"in/{batch_id}.csv", header + batch)
        os.utime(path, (batch_id, batch_id))
    store = catch_up(changelog.start, pace=StreamConfig(files_per_batch=1))
    assert store.version == 3
    assert rows(changelog.products(store)) == [
        ("kept", "New", None, None, None, None, 8)
    ]
    assert spark.read.parquet(*store.live_folders(changelog.REPLICA)).count() == 2

    write_text(tmp_path / "in/new.csv", header + "10,new,INSERT,2025-03-03,,,,,\n")
    catch_up(changelog.start)
    backdate_file(
        write_text(tmp_path / "in/old.csv", header + "3,old,INSERT,2025-03-01,,,,,\n")
    )
    products_df = changelog.products(catch_up(changelog.start))
    assert rows(products_df, "product_id") == [("kept",), ("new",), ("old",)]


def test_appends_items_exactly_once_and_quarantines_malformed_documents(
    tmp_path, catch_up, crash_before_commit
):
    body = json.dumps(
        {"orders": [{"order_id": "w", "items": [{"quantity": 2, "price": 3}]}]}
    )
    bundle = [{"doc_no": 1, "body": body}, {"doc_no": 2, "body": body[:-1]}]
    write_text(tmp_path / "in/1.json", "\n".join(map(json.dumps, bundle)))
    with crash_before_commit():
        catch_up(documents.start, bundles=True)
    store = catch_up(documents.start, bundles=True)
    assert rows(documents.order_overview(store)) == [("w", None, None, None, 1, 6)]
    assert rows(store.read(documents.UNREADABLE_DOCUMENTS)) == [(2, body[:-1])]


def test_plain_documents_load_in_arrival_then_file_name_order(
    spark, tmp_path, catch_up
):
    def write_document(name: str, status: str, indent: int | None = None) -> str:
        order = {
            "order_id": "w",
            "status": status,
            "customer": {"id": "c", "name": name},
        }
        body = json.dumps({"orders": [order]}, indent=indent)
        return write_text(tmp_path / f"in/{name}.json", body)

    write_document("x", "pending", indent=2)
    write_document("y", "completed")
    write_text(tmp_path / "in/z.json", "made-up\njunk")
    assert rows(documents.order_overview(catch_up(documents.start)), "status") == [
        ("completed",)
    ]

    backdate_file(write_document("a", "cancelled"))
    store = catch_up(documents.start)
    assert rows(documents.order_overview(store)) == [
        ("w", "c", "a", "cancelled", 0, None)
    ]
    assert rows(store.read(documents.UNREADABLE_DOCUMENTS)) == [(3, "made-up\njunk")]
    assert spark.read.parquet(*store.live_folders(documents.ORDERS)).count() == 1


def test_document_replay_preserves_order_and_limits_file_count(spark, frame, tmp_path):
    def make_body(doc_no: int) -> str:
        order = {
            "order_id": "w",
            "status": f"s{doc_no}",
            "items": [{"quantity": 1, "price": 2}],
        }
        return json.dumps({"orders": [order]}, indent=2)

    # The last body is synthetic test data, deliberately truncated to make it invalid JSON.
    records = [
        *((doc_no, make_body(doc_no)) for doc_no in range(40, -20, -1)),
        (41, make_body(41)[:-1]),
    ]
    docs_df = frame("doc_no BIGINT, body STRING", records).coalesce(1)
    docs_df.write.parquet(f"{tmp_path}/order_documents.parquet")
    with patch.object(documents, "start", wraps=documents.start) as start_spy:
        overview_df = queries.stream_order_documents(spark, str(tmp_path))
    _, source_dir, output_dir = start_spy.call_args.args
    assert rows(overview_df) == [("w", None, None, "s40", 60, 120)]
    assert start_spy.call_count == 3
    assert len(list_files(spark, source_dir)) < len(records) / 3
    assert rows(open_store(spark, output_dir).read(documents.UNREADABLE_DOCUMENTS)) == [
        (61, make_body(41)[:-1])
    ]


def test_pack_mode_rejects_table_without_file_names(frame, tmp_path, catch_up):
    frame("body STRING", [('{"orders": []}',)]).write.parquet(f"{tmp_path}/in")
    with pytest.raises(Exception, match="is not a pack"):
        catch_up(documents.start, packs=True)


def test_bundle_mode_rejects_plain_document(tmp_path, catch_up):
    write_text(tmp_path / "in/1.json", '{"orders": []}')
    with pytest.raises(Exception, match="is not a bundle"):
        catch_up(documents.start, bundles=True)


def test_order_streams_resolve_columns_from_each_file_header(spark, tmp_path, catch_up):
    load_test.run(spark, load_test.FeedSpec(100, 0, 0, 0.1), f"{tmp_path}/in")
    reversed_rows = [
        dict(reversed(make_order("a", quantity=quantity).items()))
        for quantity in (7, 8)
    ]
    write_rows(tmp_path / "in/reversed.csv", reversed_rows, without=("feed_date",))
    accepted_df = catch_up(orders.start_dedup).read(orders.ACCEPTED_ORDERS)
    assert accepted_df.count() == 101
    assert rows(accepted_df.filter("order_id = 'a'"), "quantity") == [(7,)]

    write_rows(tmp_path / "in/short.csv", [make_order("b")], without=("status",))
    with pytest.raises(Exception, match="short.csv lacks required columns: status"):
        catch_up(orders.start_dedup)


def test_inbox_stages_records_exactly_once_and_reports_missing_columns(
    tmp_path, catch_up, crash_before_commit
):
    write_rows(
        tmp_path / "in/day 1+.csv",
        [make_order("a"), make_order("a", quantity=0, status="")],
    )
    catch_up(inbox.start)
    backdate_file(
        write_rows(
            tmp_path / "in/old/2.csv", [dict(reversed(make_order("b\nc").items()))]
        )
    )
    write_rows(
        tmp_path / "in/short.csv", [make_order("d")], without=("quantity", "region")
    )
    with crash_before_commit():
        catch_up(inbox.start)
    store = catch_up(inbox.start)
    columns = "file_name", "record_no", "is_valid", "order_id", "status"
    assert rows(store.read(inbox.STAGED_ORDERS), *columns) == [
        ("2.csv", 1, True, "b\nc", "completed"),
        ("day 1+.csv", 1, True, "a", "completed"),
        ("day 1+.csv", 2, False, "a", None),
    ]
    assert rows(store.read(inbox.REJECTED_FILES), "missing_columns") == [
        ("quantity,region",)
    ]


@pytest.mark.parametrize("kept", ["state", "checkpoint"])
def test_stream_fails_if_only_state_or_checkpoint_is_reset(
    spark, tmp_path, catch_up, kept
):
    write_rows(tmp_path / "in/1.csv", [make_order("a")])
    catch_up(inbox.start)
    shutil.copytree(tmp_path / "out" / kept, tmp_path / "reset" / kept)
    write_rows(tmp_path / "in/2.csv", [make_order("b")])
    with pytest.raises(Exception, match="belong to different runs"):
        inbox.start(spark, f"{tmp_path}/in", f"{tmp_path}/reset").awaitTermination()


def test_running_stream_picks_up_new_files(spark, tmp_path):
    write_rows(tmp_path / "in/1.csv", add_line_numbers([make_order("a", 9)]))
    late_file = write_rows(
        tmp_path / "late.csv",
        add_line_numbers([make_order("b", 9, order_date="2025-03-01")], 2),
    )
    query = orders.start_hourly_sales(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", StreamConfig("0 seconds")
    )
    try:
        query.processAllAvailable()
        os.link(backdate_file(late_file), tmp_path / "in/2.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    hours = rows(
        orders.hourly_sales(open_store(spark, f"{tmp_path}/out")), "hour_start"
    )
    assert hours == [(dt.datetime(2025, 3, 1),), (dt.datetime(2025, 3, 9, 10),)]
