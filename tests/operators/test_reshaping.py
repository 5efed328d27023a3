import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import NumericType

from siftmill.operators import crosstabs, reshape
from tests.comparing import rows

PAIRS_DDL = "a STRING, b STRING"


@pytest.mark.parametrize(
    ("selector", "kept"),
    [
        (reshape.columns_named("id"), ["id"]),
        (reshape.columns_containing("ice"), ["price_old", "price_new"]),
        (reshape.columns_matching(r"^\w+\.\w+$"), ["shelf.name"]),
        (reshape.columns_ending_with("_new"), ["price_new"]),
        (reshape.columns_at(-1), ["shelf.name"]),
        (reshape.columns_at(slice(0, 2)), ["id", "price_old"]),
        (reshape.columns_of_type(NumericType), ["price_old", "price_new"]),
    ],
)
def test_selects_or_drops_columns_by_selector(frame, selector, kept):
    df = frame("id STRING, price_old INT, price_new DOUBLE, `shelf.name` STRING")
    assert reshape.select_columns(df, selector).columns == kept
    assert reshape.drop_columns(df, selector).columns == [
        c for c in df.columns if c not in kept
    ]


def test_union_by_name_aligns_columns_and_keeps_duplicates(frame):
    union_df = reshape.union_by_name(
        [frame(PAIRS_DDL, [("x", "y")]), frame("b STRING", [("z",), ("z",)])]
    )
    assert rows(union_df) == [(None, "z"), (None, "z"), ("x", "y")]


def test_membership_flags_match_set_operations(frame):
    left_df = frame("n INT", [(1,), (1,), (2,), (None,)])
    right_df = frame("n INT", [(2,), (3,), (None,)])
    membership_df = reshape.flag_set_membership(left_df, right_df)
    assert rows(membership_df, "n") == rows(left_df.union(right_df).distinct())
    assert rows(membership_df.filter("in_left AND in_right"), "n") == rows(
        left_df.intersect(right_df)
    )
    assert rows(membership_df.filter("NOT in_right"), "n") == rows(
        left_df.subtract(right_df)
    )


def test_explode_range_handles_long_and_empty_ranges(frame):
    ranges_df = frame("last INT", [(25_000,), (2,), (1,), (None,)])
    exploded_df = reshape.explode_range(ranges_df, lit(2), col("last"), "n")
    summary_df = exploded_df.groupBy("last").agg(
        count("*"), count_distinct("n"), F.max("n")
    )
    assert rows(summary_df) == [(2, 1, 1, 2), (25_000, 24_999, 24_999, 25_000)]


def test_category_named_all_is_distinct_from_total_row(frame):
    df = frame(
        PAIRS_DDL, [("All", "x"), ("r", "x"), ("r", "other"), ("r", None), (None, "x")]
    )
    counts_df = crosstabs.pivot_counts(df, "a", "b", {"x": "x", "y": "y"}, other="rest")
    assert rows(crosstabs.with_margins(counts_df, "a")) == [
        ("All", False, 1, 0, 0, 1),
        ("All", True, 2, 0, 1, 3),
        ("r", False, 1, 0, 1, 2),
    ]


def test_crosstab_proportions_include_unobserved_pairs(frame):
    df = frame(PAIRS_DDL, [("r", "x"), ("r", "x"), ("r", "y"), ("s", "y")])
    assert rows(crosstabs.crosstab_proportions(df, "a", "b", "n")) == [
        ("r", "x", 2, 2 / 3, 1.0, 0.5),
        ("r", "y", 1, 1 / 3, 0.5, 0.25),
        ("s", "x", 0, 0.0, 0.0, 0.0),
        ("s", "y", 1, 1.0, 0.5, 0.25),
    ]


def test_crosstabs_handle_empty_input(frame):
    counts_df = crosstabs.pivot_counts(frame(PAIRS_DDL), "a", "b", {"x": "x"})
    assert rows(crosstabs.with_margins(counts_df, "a")) == [("All", True, 0, 0)]
    assert rows(crosstabs.crosstab_proportions(frame(PAIRS_DDL), "a", "b", "n")) == []
