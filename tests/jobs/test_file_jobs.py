"""End-to-end job tests on small input files with hand-computed expected results.

All names, addresses and malformed records are synthetic.
"""

import datetime as dt
import json
import logging

import pytest

from siftmill.errors import MissingColumnsError, RuleViolationError
from siftmill.plans.access import reports as access
from siftmill.plans.applog import parsing
from siftmill.plans.applog import reports as applog
from siftmill.plans.documents import loading
from siftmill.plans.gateway import traffic
from siftmill.plans.hr import attendance
from siftmill.plans.sales import cleaning, validated
from siftmill.plans.staff import salaries
from siftmill.sources.paged import RecordedService
from siftmill.sources.tables import API_RESPONSES
from siftmill.sources.text import read_document_files, read_numbered_lines
from tests.builders import read_rows, write_text
from tests.comparing import rows

REQUEST_HEADER = "timestamp,user_id,endpoint,status_code,response_time_ms"
UPLOAD_HEADER = (
    "order_id,product_id,category,quantity,unit_price,order_date,customer_id"
)


@pytest.fixture
def file(tmp_path):
    return lambda name, *lines: write_text(
        tmp_path / "in" / name, "\n".join(lines) + "\n"
    )


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_traffic_job_reports_endpoint_stats_and_slow_requests(spark, file, out):
    lines = ["u1,/a,200,1000", "u2,/a,400,1001", "u2,/a,399,0", "u3,,500,7"]
    source = file(
        "log.csv", REQUEST_HEADER, *[f"2025-03-01 10:00:00,{line}" for line in lines]
    )
    result = traffic.run(spark, source, str(out))
    assert rows(result["endpoint_stats"]) == [
        (None, 1, 7.0, 1.0),
        ("/a", 3, 667.0, 0.33),
    ]
    assert rows(result["slow_requests"]) == [
        (dt.datetime(2025, 3, 1, 10), "u2", "/a", 1001)
    ]


@pytest.mark.parametrize(
    ("ending", "column"),
    [("OK,5", "status_code"), ("200,1.5", "response_time"), (",5", "status_code")],
)
def test_traffic_job_fails_on_non_integer_values(spark, file, out, ending, column):
    source = file("log.csv", REQUEST_HEADER, f"2025-03-01 10:00:00,u1,/a,{ending}")
    with pytest.raises(Exception, match=f"{column}.* is not a valid"):
        traffic.run(spark, source, str(out))
    assert not out.exists()


def test_sales_cleaning(spark, file, out, caplog):
    caplog.set_level(logging.INFO, "siftmill")
    source = file(
        "sales.csv",
        "order_id,product_name,quantity,unit_price,order_date,customer_id",
        "1,麦茶,2.5,100,2025-03-01,c",
        "2,麦茶,-1,100,2025-03-01,c",
        "3,麦茶,two,100,2025-03-01,c",
        "4,,1,100,2025-03-01,c",
        "5,麦茶,1,100,2025-02-30,c",
        "6,Kettle,0,free,2025-03-01,c",
    )
    result = cleaning.run(spark, source, str(out))
    assert rows(result["sales_cleaned"], "line_no", "sales_amount") == [
        (1, 250.0),
        (6, None),
    ]
    assert rows(result["sales_summary"]) == [("Kettle", 0.0, 0.0), ("麦茶", 2.5, 250.0)]
    assert caplog.text.count("input starts with") == 5


def test_order_is_dropped_when_first_occurrence_is_invalid(spark, file, out):
    source = file(
        "upload.csv",
        UPLOAD_HEADER,
        "ORD-00000001,p,Food,0,10,2025-03-01,c",
        "ORD-00000001,p,Food,5,10,2025-03-01,c",
        "ORD-00000002,p,Food,2.9,0.01,2025-03-01,c",
        "ORD-00000003,p,Food,9999,0,2025-03-01,c",
    )
    result = validated.run(spark, source, str(out), stop_on_violation=True)
    assert rows(result["sales_summary"]) == [("Food", dt.datetime(2025, 3, 1), 2, 0.02)]


def test_single_invalid_value_rejects_batch_or_fails_job(spark, file, out):
    lines = "ORD-00000001,p,Food,1,1,2025-03-01,c", "ORD-1,p,Food,1,1,2025-03-01,c"
    source = file("upload.csv", UPLOAD_HEADER, *lines)
    with pytest.raises(RuleViolationError, match="ORD-1"):
        validated.run(spark, source, str(out), stop_on_violation=True)
    with pytest.raises(MissingColumnsError, match="product_id, category"):
        validated.run(spark, file("short.csv", "order_id"), str(out))
    assert not out.exists()

    result = validated.run(spark, source, str(out))
    assert rows(result["rejected_batches"]) == [(None, "order_id", "ORD-1", 1)]
    summaries = [path.read_text() for path in (out / "sales_summary").glob("*.csv")]
    assert summaries == ["category,order_date,total_quantity,total_amount\n"]


def test_failed_events_are_included_in_median_but_excluded_from_reports(
    spark, file, out
):
    source = file(
        "access.csv",
        "user_id,timestamp,page,action,duration_sec,status_code",
        "u1,2025-03-01 09:00:00,/a,view,10,200",
        "u1,2025-03-01 09:01:00,/a,view,31,404",
        "u1,2025-03-01 09:02:00,,view,,200",
        "u1,2025-03-01 09:03:00,/a,view,-4,200",
        "u1,,/a,view,999,200",
        "u2,2025-03-01 10:00:00,/pay,purchase,,200",
    )
    result = access.run(spark, source, str(out))
    assert rows(result["user_summary"]) == [
        ("u1", 2, 30.5, False),
        ("u2", 0, 0.0, True),
    ]
    assert rows(result["hourly_report"]) == [(9, 1, 1, 15.2), (10, 1, 1, None)]


def test_application_log_parsing_and_reports(spark, file, out):
    def make_line(time: str, endpoint: str, status: int, server: str = "s1") -> str:
        return (
            f"2025-03-01 {time}:00 [INFO] server={server} endpoint={endpoint} method=GET"
            f" status={status} response_time=10ms note=anything"
        )

    requests = [
        make_line("09:00", "/a", 200),
        make_line("09:00", "/z", 500),
        make_line("09:01", "/z", 400),
    ]
    source = file(
        "app.log", requests[0], "", *requests[1:], make_line("09:01", "/a", 200, "s-1")
    )
    result = applog.run(spark, source, str(out))
    assert result.figures == {"parsed_lines": 3, "skipped_lines": 2}
    assert rows(result["server_metrics"]) == [("s1", 3, 2, 66.7, 10.0)]
    assert rows(result["anomaly_minutes"]) == [("09:01", 1, 1, 100.0)]
    assert [row["endpoint"] for row in read_rows(out / "endpoint_report")] == [
        "/z",
        "/a",
    ]

    parse_result = parsing.run(read_numbered_lines(spark, source), str(out))
    assert rows(parse_result["skipped"], "line_no") == [(2,), (5,)]
    assert parse_result.figures == {"parsed_rows": 3, "skipped_rows": 2}


@pytest.mark.parametrize(("wrap_overnight", "hours"), [(False, -7.8), (True, 16.2)])
def test_hr_attendance(spark, file, out, wrap_overnight, hours):
    departments_path = file(
        "departments.csv", "dept_id,dept_name,manager_id", "d1,Packing,e1", "d2,Idle,"
    )
    employees_path = file(
        "employees.csv",
        "emp_id,name,dept_id,hire_date",
        "e1,Ada,d1,",
        "e2,Bo,d1,",
        "e3,Cy,d9,",
    )
    attendance_path = file(
        "attendance.csv",
        "emp_id,date,clock_in,clock_out,status",
        "e1,2025-03-03,9:00,17:15,overtime",
        "e1,2025-03-04,22:00,06:00,overtime",
        "e1,2025-03-05,09:00,,normal",
        "e9,2025-03-03,,17:00,overtime",
    )
    result = attendance.run(
        spark,
        departments_path,
        employees_path,
        attendance_path,
        str(out),
        wrap_overnight,
    )
    issues = rows(result["data_issues"], "issue_type", "record_id")
    assert issues == [
        ("invalid_dept", "e3"),
        ("invalid_emp", "e9"),
        ("missing_clock_in", "e9"),
    ]
    assert rows(result["dept_summary"]) == [("d1", "Packing", 2, hours, 1)]
    assert rows(result["employee_work"].drop("dept_name")) == [
        ("e1", "Ada", hours, 2),
        ("e2", "Bo", 0, 0),
    ]


def test_department_overtime_can_count_records_instead_of_employees(frame):
    departments_df = frame("dept_id STRING, dept_name STRING", [("d1", "Packing")])
    workloads_df = frame(
        "dept_id STRING, tenths BIGINT, overtime_count BIGINT", [("d1", 5, 3)] * 2
    )
    report_df = attendance.department_report(
        departments_df, workloads_df, count_overtime_records=True
    )
    assert rows(report_df) == [("d1", "Packing", 2, 1.0, 6)]


def test_loads_one_order_document_per_file(spark, file, tmp_path, out):
    def make_document(
        order_id: str, email: str | None, status: str, *quantities: int
    ) -> str:
        items = [
            {"product_id": "p", "name": "Kettle", "quantity": n, "price": 10}
            for n in quantities
        ]
        customer = {"id": "c", "name": "Ada", "email": email}
        order = {
            "order_id": order_id,
            "customer": customer,
            "items": items,
            "status": status,
        }
        return json.dumps({"orders": [order]}, indent=2)

    file("1.json", make_document("w1", "ada@example.invalid", "pending", 5, 4))
    file("2.json", make_document("w2", "ada@example.invalid", "completed", 7)[:-9])
    file("3.json", make_document("w3", "ada@example.invalid", "completed"))
    file("4.json", make_document("w1", None, "completed", 3))
    spark.sql(f"CREATE DATABASE web_shop LOCATION '{tmp_path}/catalog'")

    for _ in range(2):
        result = loading.run(
            read_document_files(spark, f"{tmp_path}/in"), str(out), "web_shop"
        )
        assert rows(spark.table("web_shop.customers")) == [("c", "Ada", None)]
    assert rows(result["orders"], "order_id", "status") == [
        ("w1", "completed"),
        ("w3", "completed"),
    ]
    assert rows(result["order_items"], "id", "quantity") == [(1, 5), (2, 4), (3, 3)]
    assert rows(result["unreadable_documents"], "doc_no") == [(2,)]
    assert rows(result["customer_spend"]) == [("c", "Ada", 120)]
    assert rows(result["product_ranking"]) == [("p", "Kettle", 12, 1)]


def test_site_with_exhausted_retries_is_reported_and_not_published(frame, out):
    departments = json.dumps(
        {"data": [{"id": 1, "name": "Packing"}, {"id": 1, "name": "Later"}]}
    )
    employees = [
        {
            "id": 1,
            "department_id": 1,
            "salary": 100,
            "join_date": "2024-04-01",
            "status": "active",
        },
        {"id": 2, "department_id": 1, "salary": 201, "join_date": "2021-04-01"},
        {"id": 3, "department_id": 1, "join_date": "unknown"},
    ]
    attempts = [(site, "/api/departments", 1, 200, departments) for site in (1, 2)]
    for site, failure_count in ((1, 2), (2, 3)):
        attempts += [(site, "/api/employees", 1, 500, "{}")] * failure_count
        attempts += [(site, "/api/employees", 1, 200, json.dumps({"data": employees}))]
    responses_df = frame(
        API_RESPONSES.ddl, [(n, *attempt) for n, attempt in enumerate(attempts)]
    )

    result = salaries.run(RecordedService(responses_df), dt.date(2025, 4, 1), str(out))

    assert result.figures == {"employees": 3, "null_salaries": 1, "failed_sites": 1}
    assert rows(result["employees_enriched"], "id", "salary") == [
        (1, 100),
        (2, 201),
        (3, 150.5),
    ]
    assert rows(result["department_report"]) == [
        (1, "Packing", 1, 150.5, 201, 100, 2.5)
    ]
    assert rows(result["failed_sites"], "site_id", "retries") == [(2, 2)]
