import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import array

from siftmill.functions import numbers, text, times, web
from tests.comparing import values


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, frame, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(column_fn, expected: dict) -> None:
        input_df = frame("text STRING", [(value,) for value in expected])
        assert dict(zip(expected, values(input_df, column_fn("text")))) == expected

    return assert_outputs


def test_parse_time_requires_full_match_and_valid_date(check):
    invalid = [None, "", "2025", "2025-02-29", "0000-01-01", "2025-3-1", "2025-03-01\n"]
    invalid += [
        "2025-03-01 24:00:00",
        "2025-03-01T10:00",
        "2025-03-01T10:00:00Z",
        " 2025-03-01",
    ]
    valid = {
        "2024-02-29": dt.datetime(2024, 2, 29),
        "2025-03-01 23:59:59": dt.datetime(2025, 3, 1, 23, 59, 59),
        "2025-03-01T00:00:01": dt.datetime(2025, 3, 1, 0, 0, 1),
    }
    check(times.parse_time, {**valid, **dict.fromkeys(invalid)})


def test_clock_minutes_requires_valid_time_of_day(check):
    invalid = dict.fromkeys([None, "24:00", "9:60", "9:5", "--:--", "009:00"])
    check(times.clock_minutes, {"0:00": 0, "9:05": 545, "23:59": 1439, **invalid})


def test_parse_number_accepts_only_plain_decimals(check):
    invalid = dict.fromkeys(
        [None, "", "two", "NaN", "1d", "1e3", "1,000", ".5", "5.", "\t1", "１"]
    )
    check(numbers.parse_number, {" 4 ": 4.0, "+2.5": 2.5, "-0.10": -0.1, **invalid})


def test_parse_whole_part_avoids_floating_point_precision_loss(check):
    expected = {
        "9007199254740993.9": 2**53 + 1,
        "0.99999999999999999999": 0,
        " +2.5 ": 2,
    }
    check(numbers.parse_whole_part, expected)


def test_is_filled_treats_unicode_whitespace_as_blank(check):
    blanks = dict.fromkeys(
        [None, "", " \t\n", "\N{IDEOGRAPHIC SPACE}", "\N{NO-BREAK SPACE}"], False
    )
    check(text.is_filled, {" x ": True, **blanks})


def test_path_segments(check):
    check(
        web.path_segment,
        {"/a/b": "a", "/a": "a", "/": "", "a/b/c": "b", "a": None, None: None},
    )


def test_recode_replaces_only_exact_matches(check):
    check(
        lambda column: text.recode(column, {"a": "b"}),
        {"a": "b", "aa": "aa", None: None},
    )


@pytest.mark.parametrize("digits", [0, 1, 2, 4])
def test_rounded_ratio_matches_exact_half_even_rounding(frame, digits):
    pairs = [(n, d) for n in range(-60, 60) for d in (1, 2, 3, 8, 20, 200, 20_000)]
    pairs += [(2675, 1000), (10**17 * 5 + 1, 10**18)]
    actual = values(
        frame("n BIGINT, d BIGINT", pairs), numbers.rounded_ratio("n", "d", digits)
    )
    assert actual == [float(round(Fraction(n, d), digits)) for n, d in pairs]


def test_division_by_zero_returns_null_or_default(frame):
    ratios = (
        numbers.rounded_ratio("n", "d", 1),
        numbers.safe_divide("n", "d"),
        numbers.safe_divide("n", "d", 0.0),
    )
    assert tuple(frame("n INT, d INT", [(1, 0)]).select(*ratios).first()) == (
        None,
        None,
        0.0,
    )


def test_stable_sum_is_independent_of_partitioning(frame):
    rng = random.Random(1)
    amounts = [rng.randrange(-(10**9), 10**9) / 100 for _ in range(5000)]
    df = frame("amount DOUBLE", [(amount,) for amount in amounts])
    sums = {
        df.repartition(n).agg(numbers.stable_sum("amount")).first()[0]
        for n in (1, 3, 7)
    }
    assert sums == {math.fsum(amounts)}


def test_wide_sum_avoids_bigint_overflow(frame):
    assert (
        frame("n BIGINT", [(2**62,)] * 4).agg(numbers.wide_sum("n")).first()[0] == 2**64
    )


def test_timestamps_in_dst_gap_are_not_shifted(frame, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    df = frame("at TIMESTAMP_NTZ", [(dt.datetime(2025, 3, 9, 2, 30, 45),)])
    truncated_cols = [
        times.truncate_timestamp(unit, "at").cast("string")
        for unit in ("day", "hour", "minute")
    ]
    assert values(df, array(*truncated_cols, times.format_hour_minute("at"))) == [
        ["2025-03-09 00:00:00", "2025-03-09 02:00:00", "2025-03-09 02:30:00", "02:30"]
    ]
