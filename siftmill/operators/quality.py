"""Row-level validation rules and failure handling: drop, quarantine, reject a batch or raise."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from siftmill.errors import MissingColumnsError, RuleViolationError
from siftmill.functions.base import all_of, null_as_false, concat_flag_names
from siftmill.operators.joins import lookup_join
from siftmill.workspace import materialize

MAX_ERROR_EXAMPLES = 20


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule on one column. A row violates it if the condition is false or null."""

    column: str
    condition: Column

    @property
    def is_broken(self) -> Column:
        return ~null_as_false(self.condition)


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes every rule. Supports predicate pushdown when used as a filter."""
    return all_of(rule.condition for rule in rules)


def fails(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates any rule. The result is never null."""
    return ~null_as_false(passes_rules(rules))


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the invalid rows with an added ``failed_rules`` column listing every violated rule."""
    failed_rules = concat_flag_names({rule.column: rule.is_broken for rule in rules})
    return df.filter(fails(rules)).withColumn("failed_rules", failed_rules)


def list_issues(df: DataFrame, id_col: str, details: Mapping[str, Column]) -> DataFrame:
    """Return one row per record and issue type whose message in ``details`` is not null."""
    messages = df.select(
        col(id_col).alias("record_id"),
        *[message.alias(issue_type) for issue_type, message in details.items()],
    )
    issues = messages.unpivot("record_id", list(details), "issue_type", "detail")
    return issues.dropna(subset=["detail"]).select("issue_type", "record_id", "detail")


def find_batch_violations(
    df: DataFrame, batch_col: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return each failed batch's first violated rule, with every invalid value and its count."""
    first_violation = coalesce(
        *[
            when(
                rule.is_broken,
                struct(
                    lit(rule_index).alias("_rule_no"),
                    lit(rule.column).alias("failed_check"),
                    col(rule.column).cast("string").alias("bad_value"),
                ),
            )
            for rule_index, rule in enumerate(rules)
        ]
    )
    violations = materialize(
        df.filter(fails(rules))
        .select(batch_col, inline(array(first_violation)))
        .groupBy(batch_col, "_rule_no", "failed_check", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )
    first_failed_rules = violations.groupBy(batch_col).agg(
        F.min("_rule_no").alias("_rule_no")
    )
    return lookup_join(
        violations, first_failed_rules, [batch_col, "_rule_no"], "semi", null_safe=True
    ).drop("_rule_no")


def drop_failed_batches(
    df: DataFrame, batch_col: str, violations: DataFrame
) -> DataFrame:
    """Drop all rows whose batch appears in ``violations``."""
    return lookup_join(
        df, violations.select(batch_col).distinct(), [batch_col], "anti", null_safe=True
    )


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str = "the input"
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(missing, source)


def require_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``df``, or raise ``RuleViolationError`` for the first rule that any row violates."""
    violation_counts = df.agg(*[count_if(rule.is_broken) for rule in rules]).first()
    for rule, count in zip(rules, violation_counts):
        if count:
            invalid_values = (
                df.filter(rule.is_broken)
                .select(rule.column)
                .distinct()
                .orderBy(rule.column)
            )
            examples = [row[0] for row in invalid_values.take(MAX_ERROR_EXAMPLES)]
            raise RuleViolationError(rule.column, examples)
    return df


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise ``RuleViolationError`` if it contains duplicate keys."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_copies"))
    examples = counts.filter(col("_copies") > 1).select(*keys).take(MAX_ERROR_EXAMPLES)
    if examples:
        raise RuleViolationError(
            f"unique {', '.join(keys)}", [tuple(row) for row in examples]
        )
    return df
