import itertools
import random

import pytest
from pyspark.sql.functions import col, lit

from siftmill.operators import changes
from siftmill.operators.changes import SnapshotComparator
from tests.builders import march_date
from tests.comparing import rows, values

DDL = "key STRING, name STRING, size INT"
COMPARISON = SnapshotComparator(["key"], ["name", "size"])


def random_snapshot(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = rng.sample([None, "", *map(str, range(30))], 26)
    return [(key, rng.choice([None, ""]), rng.choice([None, 0])) for key in keys]


def test_report_describes_each_change(frame):
    old_df = frame(
        DDL, [("same", None, None), ("edited", "a", None), ("gone", None, None)]
    )
    new_df = frame(
        DDL, [("same", None, None), ("edited", "a ", 7), ("new", None, None)]
    )
    assert rows(COMPARISON.report(COMPARISON.diff(old_df, new_df))) == [
        ("edited", "UPDATE", "name,size", "name:a→a , size:null→7"),
        ("gone", "DELETE", "-", "Deleted record"),
        ("new", "INSERT", "-", "New record"),
        ("same", "UNCHANGED", "-", "-"),
    ]


@pytest.mark.parametrize("find", [COMPARISON.diff, COMPARISON.diff_by_fingerprint])
def test_applying_diff_reproduces_new_snapshot(frame, any_size, find):
    old_df = frame(DDL, random_snapshot(1))
    new_df = frame(DDL, random_snapshot(2))
    changes_df = COMPARISON.change_rows(find(old_df, new_df)).withColumn(
        "sequence", lit(1)
    )
    replayed_df = changes.apply_change_log(
        old_df, changes_df.union(changes_df), ["key"], "sequence", "change_type"
    )
    assert rows(replayed_df.drop("sequence")) == rows(new_df)


def test_diff_series_matches_pairwise_diffs(frame):
    days = [march_date(1), march_date(2), march_date(5)]
    input_rows = [(*row, day) for day in days for row in random_snapshot(day.day)]
    series_df = COMPARISON.diff_series(
        frame(f"{DDL}, day DATE", input_rows), "day", days
    )
    for previous_day, day in itertools.pairwise(days):
        expected_df = COMPARISON.diff(
            *[frame(DDL, random_snapshot(date.day)) for date in (previous_day, day)]
        )
        actual_df = series_df.filter(
            (col("day") == day) & (col("previous_date") == previous_day)
        )
        assert rows(actual_df, *expected_df.columns) == rows(expected_df)


def test_closes_version_when_key_is_missing_from_snapshot(frame):
    days = [march_date(day) for day in (1, 2, 4, 5, 6)]
    input_rows = [
        ("k", None, size, march_date(day))
        for day, size in ((1, 1), (2, 1), (5, 1), (6, 2))
    ]
    versions_df = COMPARISON.versions(
        frame(f"{DDL}, day DATE", input_rows), "day", days
    )
    assert rows(versions_df, "version_no", "valid_from", "valid_to", "is_current") == [
        (1, march_date(1), march_date(4), False),
        (2, march_date(5), march_date(6), False),
        (3, march_date(6), None, True),
    ]


def test_distinct_rows_have_distinct_hashes(frame):
    pairs = list(
        itertools.product([None, "", "-", "a", "aa", "1:a", "0:", "null"], repeat=2)
    )
    hashes = values(frame("x STRING, y STRING", pairs), changes.row_hash(["x", "y"]))
    assert len(set(hashes)) == len(pairs)
    assert {len(row_hash) for row_hash in hashes} == {64}
