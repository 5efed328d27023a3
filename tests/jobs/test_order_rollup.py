from decimal import Decimal

import pytest

from siftmill.errors import DataError, MissingColumnsError
from siftmill.plans.orders import (
    analysis,
    cleaning,
    incremental,
    ingest,
    large_file,
    rollup,
)
from siftmill.sources.delimited import Dialect
from siftmill.sources.tables import ORDER_FEED
from tests.builders import (
    march_date,
    add_line_numbers,
    make_order,
    read_rows,
    write_rows,
    write_text,
)
from tests.comparing import rows

REPORTS = "category_summary", "region_summary", "hourly_summary"

FEED = [
    make_order("a", quantity=2),
    make_order("b", quantity=0),
    make_order("c", category="apparel", quantity=3, order_date="2025-03-01 12:30:00"),
    make_order("a", quantity=50),
    make_order("b"),
    make_order("d", region="south", status="cancelled"),
    make_order("e", category=None, unit_price=None, order_date="2025-03-01T12:00:00"),
    make_order("c", customer_id=" "),
    make_order("f", status="cancelled"),
]
EXPECTED_ROW_COUNTS = {
    "rows_in": 9,
    "invalid_rows": 2,
    "duplicate_rows": 1,
    "kept_rows": 6,
}


def assert_expected_reports(result) -> None:
    assert rows(result["category_summary"]) == [
        ("apparel", 1, 3, 300, 300),
        ("audio", 2, 3, 300, 150),
    ]
    assert rows(result["region_summary"]) == [
        ("north", 4, 600, "apparel", 5, 1, 0.2),
        ("south", 0, 0, None, 1, 1, 1.0),
    ]
    assert rows(result["hourly_summary"]) == [(10, 2, 300, 1), (12, 2, 300, 1)]
    assert EXPECTED_ROW_COUNTS.items() <= result.figures.items()


def test_rollup_falls_back_to_file_order_and_overwrites_on_rerun(spark, tmp_path):
    source = write_rows(
        tmp_path / "orders.csv", FEED, without=("feed_date", "payment_method")
    )
    for dialect in (Dialect(), Dialect(multiline=False)):
        result = rollup.run(spark, source, str(tmp_path / "out"), dialect)
        assert_expected_reports(result)
    assert result.figures["region_summary_rows"] == 2
    assert [row["hour"] for row in read_rows(tmp_path / "out/hourly_summary")] == [
        "10",
        "12",
    ]


@pytest.mark.parametrize(
    "body", ["", "1,2025-03-01,a,c,2025-03-01,p,audio,-1,5,north,card,completed"]
)
def test_empty_or_all_invalid_input_writes_header_only_reports(spark, tmp_path, body):
    source = write_text(
        tmp_path / "orders.csv", ",".join(ORDER_FEED.schema.names) + "\n" + body
    )
    result = rollup.run(spark, source, str(tmp_path / "out"))
    for name in REPORTS:
        contents = [
            path.read_text() for path in (tmp_path / "out" / name).glob("*.csv")
        ]
        assert contents == [",".join(result[name].columns) + "\n"]
        assert result.figures[f"{name}_rows"] == 0


def test_missing_column_fails_job_before_writing(spark, tmp_path):
    source = write_rows(tmp_path / "orders.csv", FEED, without=("category",))
    with pytest.raises(MissingColumnsError, match="category"):
        rollup.run(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_incremental_rollup_is_idempotent_across_restarts_crashes_and_redeliveries(
    spark, tmp_path, crash_before_commit
):
    input_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "out")
    feed = add_line_numbers(FEED)
    deliveries = {
        "z": feed[:3],
        "y [1]": feed[3:6],
        "y again": feed[3:6],
        "x": feed[6:],
    }
    for name, records in deliveries.items():
        write_rows(input_dir / f"{name}.csv", records)

    partial_run = incremental.run(
        spark, str(input_dir), output_dir, piece_rows=3, max_pieces=1
    )
    assert partial_run.figures["rows_in"] == 3
    with crash_before_commit():
        incremental.run(spark, str(input_dir), output_dir, piece_rows=3)
    write_rows(input_dir / "z again.csv", feed[:2])
    write_rows(input_dir / "z and y again.csv", feed[2:5])
    assert_expected_reports(
        incremental.run(spark, str(input_dir), output_dir, piece_rows=3)
    )


def test_chunks_without_line_numbers_are_ordered_by_file_name(spark, tmp_path):
    write_rows(tmp_path / "in/1.csv", FEED[:2])
    write_rows(tmp_path / "in/2.csv", FEED[2:])
    assert_expected_reports(
        incremental.run(spark, f"{tmp_path}/in", f"{tmp_path}/out", 3)
    )


def test_interleaved_files_are_processed_in_line_number_order(spark, tmp_path):
    feed = add_line_numbers(
        [
            make_order("x"),
            make_order("a"),
            make_order("a", quantity=50),
            make_order("y"),
        ]
    )
    write_rows(tmp_path / "in/odd.csv", feed[0::2])
    write_rows(tmp_path / "in/even.csv", feed[1::2])
    result = incremental.run(spark, f"{tmp_path}/in", f"{tmp_path}/out", piece_rows=2)
    assert rows(result["category_summary"], "total_quantity") == [(3,)]


def test_single_file_is_chunked_and_reprocessed_when_replaced(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_rows(input_dir / "orders.csv", FEED)
    partial_run = incremental.run(
        spark, str(input_dir), output_dir, piece_rows=4, max_pieces=1
    )
    assert partial_run.figures["rows_in"] == 4
    write_rows(input_dir / "resent.csv", FEED)
    resumed_run = incremental.run(spark, str(input_dir), output_dir, piece_rows=4)
    assert_expected_reports(resumed_run)
    assert (
        resumed_run.figures["pieces_loaded"],
        resumed_run.figures["region_summary_rows"],
    ) == (2, 2)

    write_rows(input_dir / "orders.csv", [make_order("a"), make_order("new")])
    metrics = incremental.run(spark, str(input_dir), output_dir).figures
    assert (metrics["rows_in"], metrics["duplicate_rows"], metrics["kept_rows"]) == (
        11,
        2,
        7,
    )


def test_large_file_load_records_row_counts_per_chunk(
    spark, tmp_path, crash_before_commit
):
    source = write_rows(tmp_path / "orders.csv", FEED, ("feed_date",))
    output_dir = f"{tmp_path}/out"
    large_file.run(spark, source, output_dir, piece_rows=3, max_pieces=1)
    with crash_before_commit():
        large_file.run(spark, source, output_dir, piece_rows=3)
    with pytest.raises(DataError, match="was replaced"):
        large_file.run(
            spark,
            write_rows(tmp_path / "other.csv", FEED[::-1]),
            output_dir,
            piece_rows=3,
        )

    result = large_file.run(spark, source, output_dir, piece_rows=4)
    assert rows(result["ledger"]) == [
        (1, 3, 1, 0, 2, 5),
        (2, 4, 0, 1, 3, 3),
        (3, 2, 1, 0, 1, 1),
    ]
    loaded = rows(result["orders"], "order_id", "record_no")
    assert loaded == list(zip("abcdef", (1, 5, 3, 6, 7, 9)))
    assert result.figures == {"pieces": 3, **EXPECTED_ROW_COUNTS}


def test_clean_orders_is_idempotent(frame):
    orders_df = cleaning.clean_orders(frame(ORDER_FEED.ddl, add_line_numbers(FEED)))
    assert rows(cleaning.clean_orders(orders_df)) == rows(orders_df)


def test_quarantined_and_valid_row_counts_reconcile(frame, tmp_path):
    result = cleaning.run_quarantine(
        frame(ORDER_FEED.ddl, add_line_numbers(FEED)), str(tmp_path)
    )
    failures = rows(result["quarantined_rows"], "line_no", "failed_rules")
    assert failures == [(2, "quantity"), (8, "customer_id")]
    assert result["valid_rows"].count() == 7
    assert (result.figures["broke_quantity"], result.figures["broke_order_date"]) == (
        1,
        0,
    )


def test_export_is_globally_sorted_across_part_files(frame, as_if_large, tmp_path):
    sort_keys = [
        (region, price)
        for region in ("Z", "a", None)
        for price in (Decimal(10), Decimal(9), None)
    ]
    sorted_records = [
        make_order(str(n), region=region, unit_price=price)
        for n, (region, price) in enumerate(sort_keys)
    ]
    orders_df = cleaning.clean_orders(
        frame(ORDER_FEED.ddl, add_line_numbers(sorted_records[::-1]))
    )
    exported_df = analysis.with_sort_positions(
        analysis.export_sorted(orders_df, str(tmp_path))
    )
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert [row["order_id"] for row in read_rows(tmp_path)] == list("012345678")
    assert rows(exported_df, "sort_position", "order_id") == list(
        enumerate("012345678", 1)
    )


def test_ingest_handles_schema_drift_using_per_file_headers(spark, tmp_path, caplog):
    first, second, third, fourth = add_line_numbers(
        [make_order("a"), make_order("b"), make_order("c", 2), make_order("d", 2)]
    )
    write_rows(tmp_path / "in/2025-03-01/reversed.csv", [dict(reversed(first.items()))])
    extra_column_row = {"note, free": "line\nwith order_id", **second}
    write_rows(
        tmp_path / "in/2025-03-01/extended.csv",
        [extra_column_row],
        without=("payment_method",),
    )
    write_rows(tmp_path / "in/2025-03-02/whole.csv", [third])
    write_rows(
        tmp_path / "in/2025-03-02/short.csv", [fourth], without=("region", "category")
    )

    result = ingest.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert rows(result["load_report"]) == [
        (march_date(1), True, None, 2, 2, 1),
        (march_date(2), False, "category,region", 0, 0, 0),
    ]
    loaded = [
        row.asDict()
        for row in result["orders"].drop("delivery").orderBy("line_no").collect()
    ]
    assert loaded == [first, {**second, "payment_method": None}]
    assert "rejected 2025-03-02, which lacks category,region" in caplog.text
