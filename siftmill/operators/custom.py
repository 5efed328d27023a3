"""Apply user-defined Python functions to rows or groups, in Arrow batches.

Use these only for logic that cannot be written as column expressions.
"""

import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, repeat
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from siftmill.operators.ordering import cumulative_value_counts
from siftmill.workers import Batches, map_batches

_GROUPS_PER_BATCH = 10_000


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def apply_row_udf(
    func: Callable[..., Any],
    input_cols: Sequence[str],
    result_type: str,
    deterministic: bool = True,
) -> Column:
    """Compute a column by calling ``func`` with each row's ``input_cols`` as positional arguments.

    Nulls are passed as ``None``, and nullable integers are not coerced to floats. ``result_type``
    is a DDL string; for a struct, ``func`` returns a dict or a tuple. Spark may call a
    ``deterministic`` function more than once per row.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[column.to_pylist() for column in columns])), arrow_type
        )

    udf = arrow_udf(apply, spark_type)
    return (udf if deterministic else udf.asNondeterministic())(*input_cols)


class SortedValues:
    """A single-pass iterable of a group's non-null values in ascending order. Supports ``len``.

    Values are streamed lazily, so memory use does not depend on group size.
    """

    def __init__(self, first: dict, remaining: Iterator[dict]):
        self._size = first["group_rows"]
        self._steps = self._own_steps(first, remaining)
        self._values = chain.from_iterable(
            repeat(r["_value"], r["rows"]) for r in self._steps
        )

    def __len__(self) -> int:
        return self._size

    def __iter__(self) -> Iterator:
        values, self._values = self._values, None
        if values is None:
            raise RuntimeError(
                "a group's values stream by once; take list(values) to keep them"
            )
        return values

    def skip_rest(self) -> None:
        for _ in self._steps:
            pass

    @staticmethod
    def _own_steps(record: dict, remaining: Iterator[dict]) -> Iterator[dict]:
        yield record
        while record["rows_before"] + record["rows"] < record["group_rows"]:
            yield (record := next(remaining))


def reduce_values(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    func: Callable[[SortedValues], Any],
    result_type: str,
    output_col: str,
) -> DataFrame:
    """Apply ``func`` to each group's non-null values, returning ``group_rows`` and the result.

    All-null groups are omitted. Spark counts and sorts the values, so a hot key sends only its
    distinct values to Python. If that is still too slow for one task, use ``reduce_groups`` to
    distribute the work.
    """
    counts_df = cumulative_value_counts(
        df.select(*by, col(value_col).alias("_value")), "_value", by
    )
    schema = StructType([*counts_df.select(*by, "group_rows").schema])
    schema.add(output_col, DataType.fromDDL(result_type))
    arrow_schema = to_arrow_schema(schema)

    def iter_results(records: Iterator[dict]) -> Iterator[dict]:
        for first in records:
            values = SortedValues(first, records)
            yield first | {output_col: func(values)}
            values.skip_rest()

    def reduce_partition(batches: Batches) -> Batches:
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        for groups in batched(iter_results(records), _GROUPS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(groups), arrow_schema)

    sorted_df = counts_df.repartition(*by or [1]).sortWithinPartitions(
        *by, "rows_before"
    )
    return map_batches(sorted_df, reduce_partition, schema.toDDL())


@dataclass(frozen=True)
class ValueChunk:
    """A contiguous range of one group's ascending values, with their frequencies in ``counts``."""

    values: list
    counts: list[int]
    rows_before: int
    group_rows: int


@dataclass(frozen=True)
class GroupReducer:
    """A two-phase aggregation that reduces a group's values to a single result.

    ``summarise`` reduces one ``ValueChunk`` to any picklable partial result; a large group's
    chunks are distributed across tasks. ``finish`` receives the partials in ascending chunk order.
    """

    summarise: Callable[[ValueChunk], Any]
    finish: Callable[[list], Any]
    result_type: str


def reduce_groups(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    reducer: GroupReducer,
    output_col: str,
    stretch_rows: int = 100_000,
) -> DataFrame:
    """Apply ``reducer`` to each group's non-null values, returning ``group_rows`` and the result.

    ``group_rows`` is the non-null count, and all-null groups are omitted. Spark counts and sorts
    the values. Python receives at most ``stretch_rows`` of them per call.
    """
    register_module_by_value(__name__)

    def summarise_chunk(
        values: list, counts: list[int], rows_before: int, group_rows: int
    ) -> bytes:
        return pickle.dumps(
            reducer.summarise(ValueChunk(values, counts, rows_before, group_rows))
        )

    def merge_summaries(summaries: list[bytes]) -> Any:
        return reducer.finish([pickle.loads(summary) for summary in summaries])

    value_counts = sort_array(collect_list(struct(value_col, "rows")))
    chunks_df = (
        cumulative_value_counts(df, value_col, by)
        .groupBy(*by, floor(col("rows_before") / stretch_rows))
        .agg(
            value_counts[value_col].alias("_values"),
            value_counts["rows"].alias("_counts"),
            F.min("rows_before").alias("rows_before"),
            F.max("group_rows").alias("group_rows"),
        )
    )
    summary = apply_row_udf(
        summarise_chunk, ["_values", "_counts", "rows_before", "group_rows"], "binary"
    )
    sorted_summaries = sort_array(collect_list(struct("rows_before", "_summary")))[
        "_summary"
    ]
    result = apply_row_udf(merge_summaries, ["_summaries"], reducer.result_type)
    return (
        chunks_df.withColumn("_summary", summary)
        .groupBy(*by, "group_rows")
        .agg(sorted_summaries.alias("_summaries"))
        .select(*by, "group_rows", result.alias(output_col))
    )
