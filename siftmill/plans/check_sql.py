"""SQL fragments shared by the DuckDB reference queries."""

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')"
        f" THEN TRY_CAST({expr} AS TIMESTAMP) END"
    )


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a double, yielding null if it is invalid."""
    pattern = r" *[+-]?\d+(\.\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN CAST(trim({expr}) AS DOUBLE) END"


def is_not_blank_sql(expr: str) -> str:
    """Return a SQL predicate that is true if ``expr`` contains a non-whitespace character."""
    return f"coalesce(regexp_matches({expr}, '[^{WHITE_SPACE}]'), false)"


def divide_half_even_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that divides two integers and rounds half-even to ``scale`` decimal places."""
    dividend = f"(abs(CAST({numerator} AS HUGEINT)) * {10**scale})"
    divisor = f"nullif({denominator}, 0)"
    round_up = (
        f"2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor}"
    )
    return f"(CAST(sign({numerator}) * ({dividend} // {divisor} + CAST({round_up} AS INT)) AS DOUBLE) / {10**scale})"
