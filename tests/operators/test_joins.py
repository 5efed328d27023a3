import pytest
from pyspark.sql.functions import col, when

from siftmill.operators.joins import (
    BROADCAST_BYTES_SETTING,
    lookup_join,
    mark_orphans,
    full_outer_join,
)
from tests.comparing import max_partition_rows, get_physical_plan, rows

JOIN_KEYS = ["hot"] * 8 + [None] * 6 + ["lost"] * 5 + ["a", "b", "", "c"]
LOOKUP_TABLE = {"hot": 1, "a": 2, "": 3, None: 4, "unused": 5}


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_dict_lookup(frame, any_size, how, null_safe):
    joined_df = lookup_join(
        frame("row INT, key STRING", enumerate(JOIN_KEYS)),
        frame("key STRING, value INT", LOOKUP_TABLE.items()),
        ["key"],
        how,
        null_safe,
    )
    lookup = {
        key: value
        for key, value in LOOKUP_TABLE.items()
        if null_safe or key is not None
    }
    expected = {
        "left": [(row, key, lookup.get(key)) for row, key in enumerate(JOIN_KEYS)],
        "inner": [
            (row, key, lookup[key])
            for row, key in enumerate(JOIN_KEYS)
            if key in lookup
        ],
        "semi": [(row, key) for row, key in enumerate(JOIN_KEYS) if key in lookup],
        "anti": [(row, key) for row, key in enumerate(JOIN_KEYS) if key not in lookup],
    }
    assert rows(joined_df) == expected[how]


def test_hot_keys_match_across_integer_widths(frame, as_if_large):
    lookup_df = frame("key BIGINT, value INT", [(1, 7), (2**40, 8)])
    assert (
        rows(lookup_join(frame("key INT", [(1,)] * 6), lookup_df, ["key"]))
        == [(1, 7)] * 6
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_identical_hot_key_rows_do_not_skew_partitions(spark, as_if_large, hot_key):
    join_key = when(col("id") % 2 == 0, hot_key).otherwise(col("id")).alias("key")
    skewed_df = spark.range(6000, numPartitions=6).select(join_key)
    joined_df = lookup_join(
        skewed_df, spark.range(6000).select(col("id").alias("key"), "id"), ["key"]
    )
    assert joined_df.count() == 6000
    assert max_partition_rows(joined_df) < 1200


def test_broadcast_depends_on_measured_bytes_not_row_count(
    frame, as_if_large, configure
):
    configure({BROADCAST_BYTES_SETTING: "1000"})

    def is_broadcast(text: str) -> bool:
        lookup_df = frame("key INT, text STRING", [(1, text)])
        return "Broadcast" in get_physical_plan(
            lookup_join(frame("key INT", [(1,)]), lookup_df, ["key"])
        )

    assert is_broadcast("short")
    assert not is_broadcast("long" * 1000)


def test_null_key_is_orphan_even_if_parent_has_null_key(frame, any_size):
    children_df = frame("key STRING", [("a",), ("A",), ("A",), (None,)])
    parents_df = frame("key STRING", [("a",), ("a",), (None,)])
    result_rows = rows(mark_orphans(children_df, parents_df, ["key"]))
    assert result_rows == [(None, True), ("A", True), ("A", True), ("a", False)]


def test_outer_join_indicator_depends_on_row_presence_not_values(frame):
    left_df = frame("key INT, v INT", [(1, None), (2, None), (None, 5)])
    right_df = frame("key INT, v INT", [(2, None), (3, None), (None, 6)])
    assert rows(full_outer_join(left_df, right_df, ["key"])) == [
        (None, "both", 5, 6),
        (1, "left_only", None, None),
        (2, "both", None, None),
        (3, "right_only", None, None),
    ]
