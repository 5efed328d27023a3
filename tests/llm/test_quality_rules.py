from collections import Counter

import pytest

from siftmill.llm import queries
from siftmill.llm.quality_rules import (
    MINIMAL,
    RULES,
    STANDARD,
    STRICT,
    Policy,
    compute_rule_ablations,
    apply_policy,
    filter_by_policy,
    compute_quality_metrics,
)
from tests.comparing import get_physical_plan, rows
from tests.llm.texts import DOCS_DDL, generate_text, read_table, words


def reference_quality_metrics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(doc_words) < 50 or 2 * len(repeated_positions) > len(doc_words),
    )


def test_quality_metrics_match_reference(spark, corpus, documents):
    result_df = queries.quality_ledger(spark, corpus)
    expected = Counter(
        (doc["doc_id"], *reference_quality_metrics(doc["text"])) for doc in documents
    )
    assert Counter(row[:7] for row in rows(result_df)) == expected
    assert not any(row.kept and row.base_failed for row in result_df.collect())
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_each_rule_violation_sets_its_own_failure_bit(frame):
    clean_text = generate_text(1, 100)
    samples = {
        (): clean_text,
        ("too_short",): generate_text(1, 49),
        ("repeated_phrases",): f"{clean_text} {clean_text}",
        ("many_symbols",): clean_text.replace(" ", "# ", 11),
        ("shouting",): clean_text.upper(),
        ("odd_word_length",): " ".join(word * 4 for word in words(clean_text)),
        ("mostly_digits",): " ".join(map(str, range(100, 200))),
        ("some_repeated_lines",): f"read more\n{clean_text}\nread more",
        ("short_lines",): "\n".join(
            f"{word} no{i}" for i, word in enumerate(words(clean_text))
        ),
    }
    bitmask_rows = rows(
        compute_quality_metrics(frame(DOCS_DDL, list(enumerate(samples.values())))),
        "doc_id",
        "failure_bits",
    )
    failed_rules = [
        tuple(rule.name for rule in RULES if bits >> rule.bit & 1)
        for _, bits in bitmask_rows
    ]
    assert failed_rules == list(samples)


def test_policies_and_ablations_need_only_precomputed_metrics(frame):
    metric_rows = [
        (0, 100),
        (0b1, 10),
        (0b101, 20),
        (0b100, 300),
        (0b100, 400),
        (1 << 7, 500),
        (0b11, 5),
    ]
    metrics_df = frame("failure_bits BIGINT, n_words BIGINT", metric_rows)
    pass_counts = [
        apply_policy(metrics_df, p).filter("kept").count()
        for p in (MINIMAL, STANDARD, STRICT)
    ]
    assert pass_counts == [4, 2, 1]

    report = {
        row.rule: tuple(row)[1:]
        for row in compute_rule_ablations(metrics_df, STANDARD).collect()
    }
    assert report["too_short"] == (True, 3, 1, 10, 0)
    assert report["many_symbols"] == (True, 3, 2, 700, 0)
    assert report["repeated_phrases"] == (True, 1, 0, 0, 0b1)
    assert report["some_repeated_lines"] == (False, 1, 1, 500, 0)
    assert report["shouting"] == (True, 0, 0, 0, None)


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_long"):
        Policy(9, ("too_long",))


def test_filter_by_policy_preserves_input_columns(cluttered):
    filtered_df = filter_by_policy(cluttered)
    assert filtered_df.columns == cluttered.columns
    assert rows(filtered_df, "doc_id") == rows(
        apply_policy(compute_quality_metrics(cluttered)).filter("kept"), "doc_id"
    )


def test_standard_policy_agrees_with_sample_labels(spark, warehouse):
    results_by_id = {
        row.doc_id: row for row in queries.quality_ledger(spark, warehouse).collect()
    }
    confusion_matrix = Counter(
        (label["quality"], results_by_id[label["doc_id"]].kept)
        for label in read_table(warehouse, "labels")
        if results_by_id[label["doc_id"]].n_words >= 50
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
