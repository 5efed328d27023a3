import pytest
from pyspark.sql.functions import col

from siftmill.errors import MissingColumnsError, RuleViolationError
from siftmill.operators import monitors, quality
from siftmill.operators.quality import Rule
from tests.builders import march_date
from tests.comparing import rows, values

DDL = "batch INT, a INT, b INT"


@pytest.fixture
def rules(spark):
    return [Rule("a", col("a") > 0), Rule("b", col("b") > 0)]


def test_rule_fails_when_condition_is_null(frame, rules):
    df = frame(DDL, [(1, 1, 1), (2, None, 1), (3, 0, None)])
    assert rows(df.filter(quality.passes_rules(rules)), "batch") == [(1,)]
    assert rows(quality.quarantine(df, rules), "batch", "failed_rules") == [
        (2, "a"),
        (3, "a,b"),
    ]


def test_reports_only_first_failed_rule_per_batch(frame, rules):
    df = frame(DDL, [(1, 1, -5), (1, None, 1), (1, None, -6), (None, 1, -7), (3, 1, 1)])
    violations_df = quality.find_batch_violations(df, "batch", rules)
    assert rows(violations_df) == [(None, "b", "-7", 1), (1, "a", None, 2)]
    assert rows(quality.drop_failed_batches(df, "batch", violations_df)) == [(3, 1, 1)]


def test_violation_error_includes_rule_and_example_values(frame, rules):
    quality.require_rules(frame(DDL, [(1, 1, 1)]), rules)
    with pytest.raises(RuleViolationError) as exc_info:
        quality.require_rules(frame(DDL, [(1, 1, -2), (1, 1, -1), (1, 1, -1)]), rules)
    assert (exc_info.value.rule, exc_info.value.examples) == ("b", [-2, -1])


def test_error_lists_all_missing_columns():
    with pytest.raises(MissingColumnsError, match="b, c"):
        quality.require_columns(["a"], ["a", "b", "c"])


def test_invalid_rate_at_threshold_gets_lower_severity(frame):
    counts_df = frame(
        "rows_in INT, invalid_rows INT", [(1000, n) for n in (50, 51, 100, 101)]
    )
    classified_df = monitors.classify_invalid_rate(counts_df)
    assert values(classified_df, "severity") == ["OK", "WARNING", "WARNING", "CRITICAL"]


def test_volume_alerts_trigger_at_threshold_and_on_missing_days(frame):
    daily_df = frame(
        "day DATE, n INT",
        [
            (march_date(1), 100),
            (march_date(2), 70),
            (march_date(3), 50),
            (march_date(6), 9),
        ],
    )
    assert rows(monitors.compute_volume_changes(daily_df, "day", "n")) == [
        (march_date(1), 100, None, None, False),
        (march_date(2), 70, 100, -0.3, True),
        (march_date(3), 50, 70, -20 / 70, False),
        (march_date(4), 0, 50, -1.0, True),
        (march_date(5), 0, 0, None, False),
        (march_date(6), 9, 0, None, False),
    ]


def test_profiles_columns_of_empty_table(frame):
    assert rows(monitors.profile_columns(frame("n INT, text STRING"))) == [
        ("n", 0, 0, 0, 0, None, None),
        ("text", 0, 0, 0, 0, None, None),
    ]
