"""Resolve each employee's top-level manager in the reporting hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nullif, when

from siftmill.operators.hierarchy import find_roots
from siftmill.operators.joins import lookup_join
from siftmill.workspace import materialize


def resolve_top_managers(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each employee's top-level manager and chain length, or flag a reporting cycle.

    An employee reports to their department's manager, provided that is another known employee.
    Only managers can be intermediate nodes, so the iterative traversal is limited to them.
    """
    dept_managers = lookup_join(
        departments.select("dept_id", col("manager_id").alias("boss")),
        _get_valid_managers(departments, employees),
        ["boss"],
        "semi",
    )
    employee_edges = materialize(
        lookup_join(
            employees.select("emp_id", "dept_id"), dept_managers, ["dept_id"]
        ).select("emp_id", nullif("boss", "emp_id").alias("boss"))
    )
    manager_edges = employee_edges.join(
        employee_edges.select(col("boss").alias("emp_id")).distinct(), "emp_id", "semi"
    )
    manager_roots = find_roots(manager_edges.toDF("node", "parent")).withColumnRenamed(
        "node", "boss"
    )

    is_root = col("boss").isNull()
    return lookup_join(employee_edges, manager_roots, ["boss"]).select(
        "emp_id",
        when(is_root, col("emp_id")).otherwise(col("root")).alias("top_emp_id"),
        when(is_root, 0).otherwise(col("depth") + 1).cast("int").alias("chain_length"),
        (~is_root & col("root").isNull()).alias("reaches_loop"),
    )


def _get_valid_managers(departments: DataFrame, employees: DataFrame) -> DataFrame:
    manager_ids = departments.select(col("manager_id").alias("boss")).distinct()
    return manager_ids.join(
        employees.select(col("emp_id").alias("boss")), "boss", "semi"
    )
