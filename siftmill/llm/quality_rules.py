"""Rule-based quality filtering using a bitmask of failed rules.

The text is scanned once: ``compute_quality_metrics`` records each document's metrics and sets one
bit for each rule that it fails. A *policy* is a versioned set of rules, applied as a mask over
those bits. Once the metrics are stored, other policies and rule ablations can be evaluated without
rereading the text.

Everything runs as Spark SQL expressions, and only ``compute_rule_ablations`` shuffles. Each row is
evaluated independently on its full text, so null ids, duplicate ids and duplicate rows pass
through. Null or empty text has all-zero metrics and fails ``too_short``. Empty input produces no
rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from siftmill.functions.base import evaluate_once
from siftmill.llm.columns import (
    WORD_PATTERN,
    index_range,
    let,
    null_to_empty,
    extract_words,
)

_PHRASE_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A check on document metrics. Stored results depend on ``bit``, so never reassign it."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule(0, "too_short", lambda m: m.n_words < 50),
    Rule(1, "repeated_phrases", lambda m: 2 * m.n_repeat_words > m.n_words),
    Rule(2, "many_symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule(3, "mostly_repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule(
        4,
        "odd_word_length",
        lambda m: ~m.word_chars.between(2 * m.n_words, 12 * m.n_words),
    ),
    Rule(5, "shouting", lambda m: 5 * m.n_capitals > 2 * m.word_chars),
    Rule(6, "mostly_digits", lambda m: 2 * m.n_digits > m.word_chars),
    Rule(7, "some_repeated_lines", lambda m: 5 * m.n_dup_lines > m.n_lines),
    Rule(8, "short_lines", lambda m: m.n_words < 5 * m.n_lines),
)


@dataclass(frozen=True)
class Policy:
    """The rules a document must pass, with a version that can be recorded in the output."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - {rule.name for rule in RULES}:
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(1 << rule.bit for rule in RULES if rule.name in self.rules)

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


MINIMAL = Policy(1, ("too_short", "repeated_phrases"))
STANDARD = Policy(
    2,
    MINIMAL.rules
    + (
        "many_symbols",
        "mostly_repeated_lines",
        "odd_word_length",
        "shouting",
        "mostly_digits",
    ),
)
STRICT = Policy(3, STANDARD.rules + ("some_repeated_lines", "short_lines"))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics and ``failure_bits`` for each row.

    ``n_words`` counts words and ``word_chars`` counts their code points. ``n_symbols``,
    ``n_capitals`` and ``n_digits`` count characters. ``n_lines`` counts lines containing a word,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the text. Other input columns are dropped.
    """
    metrics_df = docs.select(
        "doc_id",
        evaluate_once(_compute_text_metrics(null_to_empty("text"))).alias("measured"),
    )
    bits = _failure_bits(col("measured"))
    return metrics_df.select("doc_id", "measured.*", bits.alias("failure_bits"))


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add or replace the ``kept`` and ``policy_version`` columns of a quality metrics table."""
    passes_policy = policy.keeps(col("failure_bits"))
    return metrics_df.withColumns(
        {"kept": passes_policy, "policy_version": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns unchanged."""
    return docs.filter(
        policy.keeps(let(_compute_text_metrics(null_to_empty("text")), _failure_bits))
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Measure the effect of toggling each rule in ``policy``, one rule at a time.

    ``failed`` counts the documents that fail the rule. ``documents_changed`` and ``words_changed``
    count the documents, and their words, whose filter result would change. ``always_with`` is a
    bitmask of the other rules that fail whenever this one does; any of them makes it redundant.
    """
    failure_patterns = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("bigint").alias("flag"),
        )
        for rule in RULES
    ]
    bits, flag = col("failure_bits"), col("flag")
    fails_rule = bits.bitwiseAND(flag) != 0
    result_changes = policy.keeps(bits) != (
        bits.bitwiseAND(flag.bitwiseXOR(policy.mask)) == 0
    )

    def sum_if(condition: Column, col_name: str) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        failure_patterns.select("*", inline(array(*rules)))
        .groupBy("rule", (flag.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            sum_if(fails_rule, "documents").alias("failed"),
            sum_if(result_changes, "documents").alias("documents_changed"),
            sum_if(result_changes, "words").alias("words_changed"),
            bit_and(when(fails_rule, bits.bitwiseXOR(flag))).alias("always_with"),
        )
    )


def _failure_bits(measured: Column) -> Column:
    return sum(
        shiftleft(rule.fails(measured).cast("bigint"), rule.bit) for rule in RULES
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    parts = struct(extract_words(text).alias("words"), lines_with_words.alias("lines"))
    return let(parts, lambda parsed: build_metrics(parsed.words, parsed.lines))


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Hashing cheaply rules out most n-grams, and the remaining candidates are compared as strings.
    Both passes append the start index to each entry so that it can be recovered after sorting.
    """
    offsets = range(_PHRASE_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in offsets]

    def get_word_positions(entry: Column) -> Column:
        start = substring_index(entry, " ", -1).cast("int")
        return array(*[start + offset for offset in offsets])

    hashed = transform(
        index_range(size(words) - _PHRASE_WORDS + 1),
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start,
    )
    candidate_starts = transform(
        _find_duplicate_entries(hashed, lambda entry: shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(2**32 - 1).cast("int"),
    )
    candidate_ngrams = transform(
        candidate_starts, lambda start: concat_ws(" ", *get_ngram(start), start)
    )
    repeated = _find_duplicate_entries(
        candidate_ngrams, lambda entry: substring_index(entry, " ", _PHRASE_WORDS)
    )
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate ``key``. The key must be a prefix of the entry."""

    def keep_duplicates(sorted_entries: Column, keys: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda _, i: keys[i].isin(get(keys, i - 1), get(keys, i + 1)),
        )

    return let(
        sort_array(entries),
        lambda sorted_entries: let(
            transform(sorted_entries, key),
            lambda keys: keep_duplicates(sorted_entries, keys),
        ),
    )
