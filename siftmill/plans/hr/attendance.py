"""Check referential integrity across the three HR tables and aggregate the hours worked."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    pmod,
    rint,
    when,
)

from siftmill.functions.numbers import total
from siftmill.functions.times import clock_minutes
from siftmill.operators.joins import lookup_join, mark_orphans
from siftmill.operators.quality import list_issues
from siftmill.plans.results import JobResult, finish
from siftmill.sources.delimited import Dialect, read_csv
from siftmill.sources.outputs import publish_with_counts
from siftmill.sources.tables import HR_ATTENDANCE, HR_DEPARTMENTS, HR_EMPLOYEES
from siftmill.workspace import materialize, materialize_as_table

_MINUTES_PER_DAY = 24 * 60


def data_issues(
    departments: DataFrame,
    employees: DataFrame,
    attendance: DataFrame,
    attendance_totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row per rule violation: unknown department, unknown employee or missing clock-in.

    Pass the result of ``aggregate_attendance`` as ``attendance_totals`` to avoid an extra scan
    of ``attendance``.
    """

    def format_issue(is_issue: Column, template: str, value_column: str) -> Column:
        return when(is_issue, format_string(template, col(value_column).cast("string")))

    is_orphan = col("is_orphan")
    employee_issues = list_issues(
        mark_orphans(employees, departments, ["dept_id"]),
        "emp_id",
        {
            "invalid_dept": format_issue(
                is_orphan, "department %s is not in the master", "dept_id"
            )
        },
    )
    attendance_issues = list_issues(
        mark_orphans(attendance, employees, ["emp_id"], child_keys=attendance_totals),
        "emp_id",
        {
            "invalid_emp": format_issue(
                is_orphan, "unknown employee attended on %s", "work_date"
            ),
            "missing_clock_in": format_issue(
                isnull("clock_in"), "no clock-in on %s", "work_date"
            ),
        },
    )
    return employee_issues.unionByName(attendance_issues)


def _tenths_of_hours(wrap_overnight: bool) -> Column:
    """Return the shift duration in tenths of an hour, rounded half-even.

    Floating-point rounding is safe here: dividing an integer by 6 only produces exact ties.
    """
    minutes = clock_minutes("clock_out") - clock_minutes("clock_in")
    if wrap_overnight:
        minutes = pmod(minutes, lit(_MINUTES_PER_DAY))
    return rint(minutes / 6).cast("bigint")


def aggregate_attendance(
    attendance: DataFrame, wrap_overnight: bool = False
) -> DataFrame:
    """Compute the time worked (``tenths`` of an hour) and ``overtime_count`` per employee ID.

    A clock-out earlier than the clock-in gives a negative duration, unless ``wrap_overnight``
    is set, in which case the shift is treated as ending the next day.
    """
    is_overtime = (col("status") == "overtime") & col("clock_in").isNotNull()
    return attendance.groupBy("emp_id").agg(
        total(_tenths_of_hours(wrap_overnight)).alias("tenths"),
        count_if(is_overtime).alias("overtime_count"),
    )


def compute_workloads(employees: DataFrame, attendance_totals: DataFrame) -> DataFrame:
    """Left join employees to their attendance totals, defaulting to 0. Neither side has key skew."""
    employee_details = employees.select("emp_id", "name", "dept_id")
    return employee_details.join(attendance_totals, "emp_id", "left").fillna(
        0, ["tenths", "overtime_count"]
    )


def _get_named_departments(departments: DataFrame) -> DataFrame:
    return departments.dropna(subset=["dept_name"]).select("dept_id", "dept_name")


def build_employee_report(departments: DataFrame, workloads: DataFrame) -> DataFrame:
    """Report hours and overtime counts for employees with a non-null name and department name."""
    joined = lookup_join(
        workloads.dropna(subset=["name"]),
        _get_named_departments(departments),
        ["dept_id"],
        "inner",
    )
    hours = (col("tenths") / 10).alias("total_hours")
    return joined.select("emp_id", "name", "dept_name", hours, "overtime_count")


def department_report(
    departments: DataFrame, workloads: DataFrame, count_overtime_records: bool = False
) -> DataFrame:
    """Report headcount, hours and overtime for departments with a non-null name.

    ``overtime_count`` is the number of employees with overtime, or the number of overtime
    records if ``count_overtime_records`` is set.
    """
    overtime_records = col("overtime_count")
    overtime_count = (
        F.sum(overtime_records)
        if count_overtime_records
        else count_if(overtime_records > 0)
    )
    department_totals = workloads.groupBy("dept_id").agg(
        count("*").alias("employee_count"),
        (F.sum("tenths") / 10).alias("total_work_hours"),
        overtime_count.alias("overtime_count"),
    )
    return _get_named_departments(departments).join(department_totals, "dept_id")


def run(
    spark: SparkSession,
    departments_path: str,
    employees_path: str,
    attendance_path: str,
    output_path: str,
    wrap_overnight: bool = False,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Read three CSV inputs and write ``data_issues``, ``dept_summary`` and ``employee_work``."""
    departments = read_csv(spark, departments_path, HR_DEPARTMENTS, dialect)
    employees = read_csv(spark, employees_path, HR_EMPLOYEES, dialect)
    attendance = materialize_as_table(
        read_csv(spark, attendance_path, HR_ATTENDANCE, dialect)
    )
    attendance_totals = materialize(aggregate_attendance(attendance, wrap_overnight))
    workloads = materialize(compute_workloads(employees, attendance_totals))
    results = {
        "data_issues": data_issues(
            departments, employees, attendance, attendance_totals
        ),
        "dept_summary": department_report(departments, workloads),
        "employee_work": build_employee_report(departments, workloads),
    }
    outputs, row_counts = publish_with_counts(results, output_path)
    return finish("HR attendance", outputs, **row_counts)
