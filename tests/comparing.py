"""Helpers for comparing Spark results with DuckDB and with each other."""

import io
import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(warehouse: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the warehouse directory."""
    connection = duckdb.connect()
    for path in Path(warehouse).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by value with nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def _sort_rows(records) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(df: DataFrame, sql: str, warehouse: str) -> None:
    """Assert that schema and rows match the DuckDB result, with a small tolerance for doubles."""
    with connect(warehouse) as connection:
        relation = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        expected = Counter(relation.fetchall())
    actual = Counter(map(tuple, df.collect()))
    assert (
        actual.total() == expected.total()
    ), f"{actual.total()} rows, not {expected.total()}"

    column_order = sorted(range(len(types)), key=lambda i: types[i] == "double")

    def subtract_rows(left: Counter, right: Counter) -> list[tuple]:
        return _sort_rows(
            [row[i] for i in column_order] for row in (left - right).elements()
        )

    for actual_row, expected_row in zip(
        subtract_rows(actual, expected), subtract_rows(expected, actual)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def values(df: DataFrame, column: Column | str) -> list:
    """Collect the values of one column or expression, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans executed in the block, including checkpoints and writes."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent_executions = store.executionsList(
            max(store.executionsCount() - 60, 0), 60
        )
        return [recent_executions.apply(i) for i in range(recent_executions.size())]

    plans = []
    last_id = max((e.executionId() for e in list_executions()), default=-1)
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in list_executions()
        if e.executionId() > last_id
    ]


def shuffled_columns(plan: str) -> list[list[str]]:
    """Return the input column names of each shuffle exchange in an executed plan."""
    tree = re.split(r"== Initial Plan ==|\n\n", plan)[0]
    exchange_inputs = [
        re.search(rf"^\({node_id}\) Exchange\nInput.*?: \[(.*)\]", plan, re.MULTILINE)[
            1
        ]
        for node_id in re.findall(r"\bExchange \((\d+)\)", tree)
    ]
    return [re.findall(r"(\w+)#\d+", columns) for columns in exchange_inputs]


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(Counter(values(df, spark_partition_id())).values())
