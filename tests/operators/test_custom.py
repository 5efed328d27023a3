import random
import statistics

import pytest
from pyspark.errors import PythonException

from siftmill.operators.custom import (
    GroupReducer,
    reduce_groups,
    reduce_values,
    apply_row_udf,
)
from siftmill.plans.gateway.latency import (
    trimmed_mean,
    two_phase_trimmed_mean,
    aggregate_latency_by_user,
)
from tests.comparing import rows, values

_RNG = random.Random(5)
VALUES_BY_GROUP_SIZE = {
    size: sorted(_RNG.randrange(40) for _ in range(size)) for size in (1, 9, 10, 205)
}


@pytest.fixture
def numbers(frame):
    input_rows = [
        (key, value)
        for key, group_values in VALUES_BY_GROUP_SIZE.items()
        for value in [None, *group_values]
    ]
    return frame("key INT, value INT", input_rows).repartition(3)


def test_row_udf_receives_none_and_exact_integers(frame):
    df = frame("n BIGINT, text STRING", [(2**53 + 1, None), (None, "x")])
    repr_col = apply_row_udf(lambda n, text: f"{n!r} {text!r}", ["n", "text"], "string")
    assert values(df, repr_col) == ["9007199254740993 None", "None 'x'"]


def test_single_phase_and_two_phase_trimmed_means_are_exact(numbers):
    single_phase_df = reduce_values(
        numbers, ["key"], "value", trimmed_mean, "double", "mean"
    )
    two_phase_df = reduce_groups(
        numbers, ["key"], "value", two_phase_trimmed_mean(), "mean", 7
    )
    assert rows(single_phase_df) == rows(two_phase_df)
    assert rows(single_phase_df) == [
        (size, size, statistics.fmean(group_values[size // 10 : size - size // 10]))
        for size, group_values in VALUES_BY_GROUP_SIZE.items()
    ]


def test_hot_key_is_reduced_in_chunks_with_same_result(spark):
    requests_df = spark.range(250_000).selectExpr(
        "'busy' AS user_id", "id % 1000 AS response_time_ms"
    )
    chunk_counter = GroupReducer(lambda chunk: None, len, "int")
    assert rows(aggregate_latency_by_user(requests_df, chunk_counter, "stretches")) == [
        ("busy", 250_000, 3)
    ]
    for reducer in (trimmed_mean, two_phase_trimmed_mean()):
        assert rows(aggregate_latency_by_user(requests_df, reducer, "mean")) == [
            ("busy", 250_000, 499.5)
        ]


def test_chunks_do_not_exceed_row_limit(numbers):
    max_size_reducer = GroupReducer(lambda chunk: len(chunk.values), max, "int")
    result_df = reduce_groups(
        numbers, ["key"], "value", max_size_reducer, "longest", stretch_rows=4
    )
    assert max(values(result_df, "longest")) <= 4


def test_reduce_values_accepts_arbitrary_function(numbers, any_size):
    result_df = reduce_values(numbers, ["key"], "value", list, "array<int>", "all")
    assert dict(rows(result_df, "key", "all")) == VALUES_BY_GROUP_SIZE


def test_reduces_string_column_without_grouping_keys(frame):
    words_df = frame("word STRING", [("b",), (None,), ("a",), ("b",)])
    result_df = reduce_values(words_df, [], "word", "+".join, "string", "joined")
    assert rows(result_df) == [(3, "a+b+b")]


def test_reduce_values_streams_large_group(spark):
    large_df = spark.range(11_000_000).selectExpr("id % 25000 AS value")
    result_df = reduce_values(large_df, [], "value", sum, "bigint", "sum")
    assert rows(result_df) == [(11_000_000, 440 * sum(range(25_000)))]


def test_reducer_can_stop_early_but_cannot_iterate_twice(numbers):
    min_df = reduce_values(
        numbers, ["key"], "value", lambda v: next(iter(v)), "int", "least"
    )
    assert dict(rows(min_df, "key", "least")) == {
        key: group_values[0] for key, group_values in VALUES_BY_GROUP_SIZE.items()
    }
    with pytest.raises(PythonException, match="stream by once"):
        reduce_values(
            numbers, ["key"], "value", lambda v: max(v) - min(v), "int", "span"
        ).collect()
