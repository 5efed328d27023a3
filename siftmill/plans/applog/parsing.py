"""Parse log lines into typed fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    get,
    instr,
    lit,
    regexp_extract,
    split,
    substr,
    substring_index,
    when,
)

from siftmill.functions.base import evaluate_once
from siftmill.functions.text import NON_WHITESPACE_PATTERN, is_filled
from siftmill.functions.times import DATE_PATTERN, TIME_PATTERN, parse_time
from siftmill.plans.results import JobResult, finish
from siftmill.sources.outputs import publish_with_counts, write_table
from siftmill.workspace import materialize

# Matches the start of a request line. Trailing text is allowed.
_WORD_PATTERN = r"[\p{L}\p{N}_]+"
_INTEGER_PATTERN = "[0-9]{1,9}"
LINE_PATTERN = (
    rf"\A{DATE_PATTERN} {TIME_PATTERN} \[{_WORD_PATTERN}\] server={_WORD_PATTERN} endpoint={NON_WHITESPACE_PATTERN}+"
    rf" method={_WORD_PATTERN} status={_INTEGER_PATTERN} response_time={_INTEGER_PATTERN}ms"
)
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add the seven fields parsed from ``line``. ``logged_at`` is null if parsing fails.

    The regex runs once per line. No field contains a space, so a split then extracts them all.
    """
    tokens = col("_words")

    def extract_value(index: int) -> Column:
        return substr(get(tokens, index), instr(get(tokens, index), "=") + 1)

    split_expr = when(col("line").rlike(LINE_PATTERN), split("line", " ", 9))
    timestamp_str = concat(get(tokens, 0), lit(" "), get(tokens, 1))
    fields = {
        "logged_at": timestamp_str.try_cast("timestamp_ntz"),
        "level": btrim(get(tokens, 2), lit("[]")),
        "server": extract_value(3),
        "endpoint": extract_value(4),
        "method": extract_value(5),
        "status": extract_value(6).cast("int"),
        "response_time": substring_index(extract_value(7), "ms", 1).cast("bigint"),
    }
    return (
        lines.withColumn("_words", evaluate_once(split_expr))
        .withColumns(fields)
        .drop("_words")
    )


def is_parsed() -> Column:
    """Check whether a row from ``with_parsed_fields`` was parsed as a request."""
    return col("logged_at").isNotNull()


def parse_requests(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with parsed fields replacing the raw text."""
    return with_parsed_fields(lines).filter(is_parsed()).drop("line")


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Return unparseable lines, with a ``reason`` separating malformed requests from other text."""
    return _with_skip_reason(
        with_parsed_fields(lines).filter(~is_parsed()).select(*lines.columns)
    )


def _with_skip_reason(skipped: DataFrame) -> DataFrame:
    line = col("line")
    reason = (
        when(~is_filled(line), "blank")
        .when(~line.rlike(_TIMESTAMP_PATTERN), "no_time")
        .when(
            parse_time(regexp_extract(line, _TIMESTAMP_PATTERN, 0)).isNull(),
            "impossible_time",
        )
        .otherwise("malformed_fields")
    )
    return skipped.withColumn("reason", reason)


def run(lines: DataFrame, output_path: str) -> JobResult:
    """Write numbered lines to the ``parsed`` and ``skipped`` tables and report their row counts."""
    lines_with_fields = materialize(
        with_parsed_fields(lines).withColumn("line", when(~is_parsed(), col("line")))
    )
    results = {
        "parsed": lines_with_fields.filter(is_parsed()).drop("line"),
        "skipped": _with_skip_reason(
            lines_with_fields.filter(~is_parsed()).select(*lines.columns)
        ),
    }
    outputs, row_counts = publish_with_counts(results, output_path, write_table)
    return finish("log parsing", outputs, **row_counts)
