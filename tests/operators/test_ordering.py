import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from siftmill.operators import groups, impute, ordering
from tests.comparing import max_partition_rows, rows

_RNG = random.Random(7)
VALUES_BY_TYPE = {
    "BIGINT": [
        -(2**63),
        2**63 - 1,
        *[_RNG.randrange(-(2**40), 2**40) for _ in range(2500)],
    ],
    "DOUBLE": [-1e300, 1e300, 5e-324, 0.0, *[_RNG.gauss(0, 100) for _ in range(2500)]],
    "STRING": ["", "é", *[f"{_RNG.random():.9f}"[2:] for _ in range(2500)]],
}


def test_row_numbers_are_consecutive_in_sort_order(frame, any_size):
    input_rows = [
        (_RNG.randrange(3), number) for number in _RNG.sample(range(10**6), 500)
    ]
    df = frame("a INT, b INT", input_rows).repartition(5)
    numbered_df = ordering.with_row_numbers(df, ["a", desc("b")], "n")
    sorted_rows = sorted(input_rows, key=lambda row: (row[0], -row[1]))
    assert rows(numbered_df, "n", "a", "b") == [
        (n, *row) for n, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("kind", VALUES_BY_TYPE)
def test_blockwise_cumulative_counts_match_full_sort(frame, configure, kind):
    configure({ordering.BLOCK_BITS_SETTING: "11"})
    values_by_key = {
        None: VALUES_BY_TYPE[kind][:7],
        "hot": VALUES_BY_TYPE[kind] + VALUES_BY_TYPE[kind][:50],
    }
    input_rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    expected = []
    for key, values in values_by_key.items():
        rows_before = 0
        for value, count in sorted(Counter(values).items()):
            expected.append((key, value, count, rows_before, len(values)))
            rows_before += count
    counts_df = ordering.cumulative_value_counts(
        frame(f"key STRING, value {kind}", input_rows), "value", ["key"]
    )
    assert rows(counts_df) == expected


@pytest.mark.parametrize(
    "value",
    [
        "id",
        "struct(id)",
        "timestamp_seconds(1741000000 + id)",
        "format_string('ORD-%08d', id)",
    ],
)
def test_single_group_of_distinct_values_is_sorted_across_partitions(
    spark, as_if_large, value
):
    counts_df = ordering.cumulative_value_counts(
        spark.range(1000).selectExpr(f"{value} AS value"), "value"
    )
    assert [
        rows_before for _, rows_before in rows(counts_df, "value", "rows_before")
    ] == list(range(1000))
    assert max_partition_rows(counts_df) < 600


def test_ties_share_rank_and_nulls_rank_last(frame, any_size):
    scores_df = frame(
        "score INT", [(5,), (9,), (None,), (5,), (-1,), (None,), *[(0,)] * 40]
    )
    ranked_rows = rows(ordering.with_rank(scores_df, "score", "rank"), "rank", "score")
    assert ranked_rows == [
        (1, 9),
        (2, 5),
        (2, 5),
        *[(4, 0)] * 40,
        (44, -1),
        (45, None),
        (45, None),
    ]


def test_mean_and_median_match_statistics_module(frame, any_size):
    values_by_key = {
        size: [_RNG.randrange(-200, 200) for _ in range(size)]
        for size in (1, 2, 5, 300)
    }
    df = frame(
        "key INT, value INT",
        [(key, n) for key, values in values_by_key.items() for n in values],
    )
    expected = [
        (key, statistics.fmean(values), statistics.median(values))
        for key, values in values_by_key.items()
    ]
    assert rows(groups.exact_mean_and_median(df, "value", ["key"])) == expected


@pytest.mark.parametrize(
    ("fills", "fill"), [(impute.mean_fills, 4.0), (impute.median_fills, 2.0)]
)
def test_imputation_skips_null_keys_and_all_null_groups(frame, fills, fill):
    input_rows = [
        ("a", 1),
        ("a", 2),
        ("a", 9),
        ("a", None),
        ("b", None),
        (None, 3),
        (None, None),
    ]
    df = frame(
        "row INT, key STRING, value INT",
        [(n, *row) for n, row in enumerate(input_rows)],
    )
    imputed_df = impute.fill_nulls_by_group(
        df, "value", fills(df, "value", ["key"]), ["key"]
    )
    assert [row[2] for row in rows(imputed_df)] == [1, 2, 9, fill, None, 3, None]


def test_joins_and_filters_by_group_statistics(frame):
    df = frame(
        "key STRING, value INT", [("a", 1), ("a", 3), ("b", 5), (None, 7), (None, 7)]
    )
    group_size = F.count("*").alias("size")
    with_stats_df = groups.with_group_stats(df, ["key"], group_size)
    assert rows(with_stats_df, "value", "size") == [
        (1, 2),
        (3, 2),
        (5, 1),
        (7, None),
        (7, None),
    ]
    filtered_df = groups.filter_groups(df, ["key"], group_size, having=col("size") >= 2)
    assert rows(filtered_df) == [("a", 1, 2), ("a", 3, 2)]


def test_first_last_and_top_label_aggregates_skip_nulls(frame):
    df = frame(
        "line INT, label STRING", [(1, None), (2, "b"), (3, "z"), (3, "z"), (9, None)]
    )
    aggregates = [
        groups.first_known("label", "line"),
        groups.last_known("label", "line"),
    ]
    aggregates += [groups.top_label("label", "line"), groups.top_label("label", lit(1))]
    assert tuple(df.agg(*aggregates).first()) == ("b", "z", "z", "b")


def test_flags_all_rows_tied_for_max(frame):
    flagged_df = groups.with_max_flag(
        frame("n INT", [(2,), (1,), (2,), (None,)]), "n", "peak"
    )
    assert rows(flagged_df) == [(None, 0), (1, 0), (2, 1), (2, 1)]
