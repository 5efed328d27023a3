import pytest

from siftmill.operators import dedup
from tests.comparing import get_physical_plan, rows


@pytest.fixture
def copies(frame):
    input_rows = [
        ("a", 3, None),
        ("a", 1, "x"),
        ("a", 2, "y"),
        ("b", 4, None),
        (None, 6, "m"),
    ]
    return frame(
        "key STRING, line INT, value STRING", [*input_rows, (None, 5, None)]
    ).repartition(3)


def test_keep_first_and_keep_last_return_complete_rows(copies):
    first_df, last_df = (
        dedup_fn(copies, ["key"], ["line"])
        for dedup_fn in (dedup.keep_first, dedup.keep_last)
    )
    assert rows(first_df) == [(None, 5, None), ("a", 1, "x"), ("b", 4, None)]
    assert rows(last_df) == [(None, 6, "m"), ("a", 3, None), ("b", 4, None)]


def test_partially_deduplicates_before_shuffle(copies):
    assert "row_number(), 1, Partial" in get_physical_plan(
        dedup.keep_first(copies, ["key"], ["line"])
    )


def test_deduplication_counts_rows_per_key(copies):
    counts_df = dedup.deduplicate_with_counts(copies, ["key"], ["line"], ["value"])
    assert rows(counts_df) == [(None, None, 2), ("a", "x", 3), ("b", None, 1)]


def test_drops_all_rows_with_non_unique_keys(copies):
    assert rows(dedup.drop_non_unique_keys(copies, ["key"])) == [("b", 4, None)]


def test_marks_keys_seen_in_previous_batches(frame, any_size):
    batch_df = frame("key STRING", [("a",), ("b",), (None,)])
    history_df = frame("key STRING", [("b",), ("c",), (None,)])
    assert rows(dedup.mark_seen(batch_df, history_df, "key")) == [
        (None, True),
        ("a", False),
        ("b", True),
    ]
