"""HR job entry points that read the three ``hr_`` tables from a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from siftmill.plans.hr import attendance, reporting_lines
from siftmill.sources.delimited import ROUND_TRIP_DIALECT
from siftmill.sources.landing import deliver_tables
from siftmill.sources.tables import HR_ATTENDANCE, HR_DEPARTMENTS, HR_EMPLOYEES
from siftmill.workspace import scratch_path


def _load_hr_tables(spark: SparkSession, warehouse: str) -> list[DataFrame]:
    return [
        table.load(spark, warehouse)
        for table in (HR_DEPARTMENTS, HR_EMPLOYEES, HR_ATTENDANCE)
    ]


def hr_attendance_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the HR job on CSV exports of the tables and return the written department summary."""
    source_paths = deliver_tables(_load_hr_tables(spark, warehouse))
    output_path = scratch_path(spark, "hr")
    return attendance.run(
        spark, *source_paths, output_path, dialect=ROUND_TRIP_DIALECT
    )["dept_summary"]


def hr_data_issues(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report unknown departments, unknown employees and missing clock-ins."""
    return attendance.data_issues(*_load_hr_tables(spark, warehouse))


def employee_work(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the hours worked and overtime record count for each employee."""
    departments, employees, attendance_records = _load_hr_tables(spark, warehouse)
    workloads = attendance.compute_workloads(
        employees, attendance.aggregate_attendance(attendance_records)
    )
    return attendance.build_employee_report(departments, workloads)


def reporting_chain(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each employee's top-level manager and flag reporting chains that reach a cycle."""
    departments = HR_DEPARTMENTS.load(spark, warehouse)
    return reporting_lines.resolve_top_managers(
        departments, HR_EMPLOYEES.load(spark, warehouse)
    )
