import json

import pytest

from siftmill import cli
from siftmill.plans.registry import QUERIES
from siftmill.sources import landing
from tests import awkward_data
from tests.builders import write_text
from tests.checked_queries import REFERENCE_SQL_BY_QUERY

COMMAND_LINES = [
    "request-log {request_log} {out} --slow-ms 500",
    "access-log {access_log} {out} --null NA",
    "app-log {app_log_lines} {out} --alert-percent 40",
    "parse-app-log {app_log_lines} {out}",
    "clean-sales {sales_raw} {out}",
    "validate-sales {sales_raw} {out}",
    "hr-attendance {hr_departments} {hr_employees} {hr_attendance} {out} --wrap-overnight",
    "order-documents {order_documents} {out} --bundles",
    "staff-api csv:{api_responses} {out} --recorded --as-of 2025-04-01 --attempts 2",
    "compare-snapshots {product_snapshots} {product_snapshots} {out}",
    "order-rollup {order_feed} {out}",
    "quarantine-orders csv:{order_feed} {out}",
    "ingest-orders {order_feed} {out}",
    "generate-orders 100 {out} --seed 3",
    "sql SELECT(count(*))FROM(log) {out} log=csv:{request_log}",
    "query slow_requests {warehouse} {out}",
    "order-rollup-incremental {order_feed} {out} --piece-rows 100 --max-pieces 1",
    "load-order-file {order_feed} {out} --piece-rows 100 --max-pieces 1",
    "nightly-products {product_snapshots} 2025-03-05 {out} --low-stock 5",
    "department-master csv:{api_responses} {out} --recorded",
    "publish-daily csv:{order_feed} {out} --first 2025-03-05 --last 2025-03-05",
    "upsert-orders parquet:{warehouse}/order_feed.parquet {out} --through 2025-03-05",
    "restate-days csv:{order_feed} {out} --through 2025-03-04",
    "dedup-orders csv:{order_feed} {out} --through 2025-03-04",
    "backfill-changes csv:{product_snapshots} {out} --first 2025-03-15",
    "audit-prices csv:{product_snapshots} {out} --last 2025-03-05",
    "load-products csv:{product_snapshots} {out}-state --through 2025-03-05 --export {out}",
    "extract-updates csv:{product_snapshots} {out} --through 2025-03-05",
    "export-orders csv:{order_feed} {out}",
    "export-snapshots csv:{product_snapshots} {out}",
    "count-visitors csv:{access_log} {out}",
    "fill-durations csv:{access_log} {out}",
    "predict-durations csv:{access_log} {out}",
    "log-anomalies {app_log_lines} {out} --alert-score 3",
    "stream product-changes {product_change_log} {out}",
]


@pytest.fixture(scope="module")
def inputs(spark, awkward_warehouse) -> dict[str, str]:
    writers = {"app_log_lines": landing.as_lines, "order_documents": landing.as_bundles}
    return {
        table.name: landing.land(
            table.load(spark, awkward_warehouse),
            writers.get(table.name, landing.as_csv),
        )
        for table in awkward_data.ROW_GENERATORS
    }


@pytest.mark.parametrize("line", COMMAND_LINES, ids=lambda line: line.split()[0])
def test_each_job_succeeds_and_writes_output(inputs, awkward_warehouse, tmp_path, line):
    argv = [
        arg.format(out=tmp_path, warehouse=awkward_warehouse, **inputs)
        for arg in line.split()
    ]
    assert cli.main(argv) == 0
    assert list(tmp_path.rglob("part-*"))


def test_metrics_are_printed_as_json(inputs, tmp_path, capsys):
    cli.main(["parse-app-log", inputs["app_log_lines"], str(tmp_path)])
    summary = json.loads(capsys.readouterr().out)
    assert summary["outputs"] == ["parsed", "skipped"]
    assert summary["parsed_rows"] + summary["skipped_rows"] == 400


def test_staff_job_fetches_from_configured_sites(spark, tmp_path, capsys):
    """Run the job against one file-backed fake site and one nonexistent site."""
    for endpoint in ("departments", "employees?page=1&per_page=20"):
        write_text(tmp_path / f"site/api/{endpoint}", '{"data": [{"id": 1}]}')
    sites_csv = (
        f"site_id,base_url\n1,{tmp_path.as_uri()}/site\n2,{tmp_path.as_uri()}/absent\n"
    )
    sites_path = write_text(tmp_path / "sites.csv", sites_csv)
    options = "--attempts", "1", "--connections", "2"
    assert (
        cli.main(["staff-api", f"csv:{sites_path}", f"{tmp_path}/out", *options]) == 0
    )
    summary = json.loads(capsys.readouterr().out)
    assert (summary["employees"], summary["failed_sites"]) == (1, 1)


def test_invalid_input_logs_error_and_exits_nonzero(inputs, tmp_path, caplog):
    assert cli.main(["order-rollup", inputs["request_log"], str(tmp_path)]) == 1
    assert "lacks required columns: order_id" in caplog.text


def test_checked_queries_are_registered_and_all_queries_have_docstrings():
    assert set(REFERENCE_SQL_BY_QUERY) <= set(QUERIES.values())
    assert all(query.__doc__ for query in QUERIES.values())
