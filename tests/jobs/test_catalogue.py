import pytest

from siftmill.errors import DataError, RuleViolationError
from siftmill.plans.catalogue import history, loads, nightly, snapshots
from siftmill.sources.store import Store
from siftmill.sources.tables import PRODUCT_SNAPSHOTS
from tests.builders import (
    file_names,
    march_date,
    make_product,
    read_rows,
    write_rows,
    write_text,
)
from tests.comparing import get_physical_plan, rows

SNAPSHOT_ROWS = [
    make_product("steady", 1),
    make_product("repriced", 1),
    make_product("returns", 1),
    make_product("steady", 2),
    make_product("repriced", 2, price=90, updated_at=march_date(2)),
    make_product("steady", 4),
    make_product("repriced", 4, price=None, updated_at=march_date(2)),
    make_product("returns", 4, updated_at=march_date(3)),
]


@pytest.fixture
def series(frame):
    return frame(PRODUCT_SNAPSHOTS.ddl, SNAPSHOT_ROWS)


def write_snapshot_file(directory, day: int) -> str:
    records = [row for row in SNAPSHOT_ROWS if row["snapshot_date"] == march_date(day)]
    return write_rows(directory / f"{day}.csv", records, without=("snapshot_date",))


def test_snapshot_diff_produces_cdc_report_and_summaries(spark, tmp_path):
    old_path = write_snapshot_file(tmp_path, 1)
    new_path = write_snapshot_file(tmp_path, 2)
    snapshots.run(spark, new_path, old_path, str(tmp_path / "out"))
    result = snapshots.run(
        spark, old_path, new_path, str(tmp_path / "out"), check_keys=True
    )
    assert rows(result["cdc_report"], "product_id", "details") == [
        ("repriced", "price:100→90, updated_at:2025-03-01→2025-03-02"),
        ("returns", "Deleted record"),
        ("steady", "-"),
    ]
    assert (
        rows(result["cdc_summary"])
        == [(3, 2, 0, 1, 1, 1)]
        == [tuple(result.figures.values())]
    )
    assert rows(result["cdc_by_category"]) == [("appliance", 1, 0, 1, 1)]
    assert rows(result["cdc_column_frequency"]) == [
        ("price", 1, 1),
        ("updated_at", 1, 1),
    ]


def test_invalid_snapshot_raises_instead_of_reporting_deletes(spark, tmp_path):
    error_cases = {
        str(tmp_path / "absent.csv"): (DataError, "no input"),
        write_text(tmp_path / "empty.csv", ""): (DataError, "no CSV header"),
        write_text(tmp_path / "page.csv", "<html>"): (
            DataError,
            "lacks required columns",
        ),
        write_rows(tmp_path / "text.csv", [make_product("p", 2, price="free")]): (
            Exception,
            "price",
        ),
        write_rows(tmp_path / "twice.csv", [make_product("p", 2)] * 2): (
            RuleViolationError,
            "unique",
        ),
    }
    for new_path, (error, message) in error_cases.items():
        with pytest.raises(error, match=message):
            snapshots.run(
                spark,
                write_snapshot_file(tmp_path, 1),
                new_path,
                f"{tmp_path}/out",
                check_keys=True,
            )
    assert not (tmp_path / "out").exists()


def test_single_snapshot_is_diffed_against_empty_baseline(frame):
    pair = snapshots.get_latest_snapshot_pair(
        frame(PRODUCT_SNAPSHOTS.ddl, SNAPSHOT_ROWS[:1])
    )
    assert rows(snapshots.PRODUCT_COMPARISON.diff(*pair), "change_type") == [
        ("INSERT",)
    ]


def test_history_export_is_idempotent_and_supports_partition_pruning(
    spark, series, tmp_path
):
    for _ in range(2):
        snapshots.export_history(series, str(tmp_path))
    exported_df = snapshots.read_history(spark, str(tmp_path))
    assert rows(exported_df) == rows(series)
    assert "PartitionFilters" in get_physical_plan(
        snapshots.get_latest_snapshot_pair(exported_df)[1]
    )


def test_backfill_overwrites_only_partitions_in_date_range(series, tmp_path):
    history.backfill_change_reports(series, str(tmp_path))
    earlier_dir, rerun_dir = (
        tmp_path / f"cdc_report/snapshot_date={march_date(day)}" for day in (2, 4)
    )
    files_before = file_names(earlier_dir), file_names(rerun_dir)
    result = history.backfill_change_reports(
        series, str(tmp_path), first=march_date(3), last=march_date(4)
    )
    assert rows(result["summary"]) == [(march_date(4), march_date(2), 2, 3, 1, 1, 0, 1)]
    assert (
        file_names(earlier_dir) == files_before[0]
        and file_names(rerun_dir) != files_before[1]
    )
    assert [list(row) for row in read_rows(rerun_dir)] == [
        ["product_id", "change_type", "changed_columns", "details"]
    ] * 3


def test_price_audit_rerun_leaves_no_duplicate_or_stale_rows(frame, series, tmp_path):
    history.audit_prices(series, str(tmp_path))
    corrected_df = frame(
        PRODUCT_SNAPSHOTS.ddl,
        [*SNAPSHOT_ROWS[:6], make_product("repriced", 4, price=90)],
    )
    audit_df = history.audit_prices(corrected_df, str(tmp_path))["price_audit"]
    assert rows(audit_df) == [
        (march_date(2), "repriced", march_date(1), 100, 90, march_date(2))
    ]


@pytest.mark.parametrize(
    ("job", "output", "columns", "expected"),
    [
        (
            loads.load_changes,
            "products",
            ["product_id", "last_change_type", "last_change_date"],
            [
                ("repriced", "UPDATE", march_date(4)),
                ("returns", "INSERT", march_date(4)),
                ("steady", "INSERT", march_date(1)),
            ],
        ),
        (
            loads.extract_updates,
            "extracts",
            ["mark_used", "product_id"],
            [
                *[
                    (None, product_id)
                    for product_id in ("repriced", "returns", "steady")
                ],
                (march_date(1), "repriced"),
                (march_date(2), "returns"),
            ],
        ),
    ],
    ids=["load_changes", "extract_updates"],
)
def test_incremental_load_resumes_after_crash_and_rejects_late_dates(
    spark, frame, series, tmp_path, crash_before_commit, job, output, columns, expected
):
    state_dir = str(tmp_path)
    first_day = march_date(1)
    after_first_day = rows(job(series, state_dir, first_day)[output])
    with crash_before_commit():
        job(series, state_dir)
    assert rows(job(series, state_dir, first_day)[output]) == after_first_day

    assert rows(job(series, state_dir)[output], *columns) == expected
    with_late_data_df = frame(
        PRODUCT_SNAPSHOTS.ddl, [*SNAPSHOT_ROWS, make_product("belated", 3)]
    )
    rerun = job(with_late_data_df, state_dir)
    assert rows(rerun[output], *columns) == expected
    assert (rerun.figures["dates_refused"], Store(spark, state_dir).version) == (1, 3)


def test_deleted_and_superseded_rows_are_removed_from_live_files(
    spark, series, tmp_path
):
    loads.load_changes(series, str(tmp_path), through=march_date(2))
    stored_df = spark.read.parquet(
        *Store(spark, str(tmp_path)).live_folders(loads.TARGET_TABLE)
    )
    assert rows(stored_df, "product_id", "price") == [("repriced", 90), ("steady", 100)]


def test_nightly_tables_stay_consistent_after_crash_rerun_and_invalid_exports(
    spark, tmp_path, crash_before_commit
):
    state_dir = str(tmp_path / "state")
    day3_rows = [
        make_product("steady", 3, stock=10),
        make_product("repriced", 3, price=None, stock=11),
    ]
    export_path = write_rows(
        tmp_path / "3.csv", [*day3_rows, make_product("new", 3, stock=0)]
    )
    nightly.run(spark, write_snapshot_file(tmp_path, 1), march_date(1), state_dir)
    with crash_before_commit():
        nightly.run(spark, export_path, march_date(3), state_dir)
    for _ in range(2):
        result = nightly.run(spark, export_path, march_date(3), state_dir)
    for path, day, message in [
        (export_path, 2, "older"),
        (f"{tmp_path}/absent.csv", 4, "no input"),
    ]:
        with pytest.raises(DataError, match=message):
            nightly.run(spark, path, march_date(day), state_dir)

    assert Store(spark, state_dir).version == 2
    assert rows(result["run_summaries"]) == [
        (march_date(1), 0, 3, 3, 0, 0, 0, 0, 0, 0),
        (march_date(3), 3, 3, 1, 2, 1, 0, 1, 2, 1),
    ]
    assert result.figures["low_stock_rows"] == 1
    assert rows(result["price_audit"]) == [
        (march_date(3), "repriced", 100, None, march_date(1))
    ]
    alerts = rows(
        result["stock_alerts"], "product_id", "old_stock", "new_stock", "low_stock"
    )
    assert alerts == [("repriced", 50, 11, False), ("steady", 50, 10, True)]
