"""All names, addresses and numbers in these tests are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from siftmill.llm import queries
from siftmill.llm.sanitise import (
    DisclosureThresholds,
    compute_disclosure_scores,
    find_personal_data,
    find_sensitive_terms,
    sanitise,
)
from tests.comparing import get_physical_plan, rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, DOCS_DDL, digest

TERMS_DDL = "term STRING, replacement STRING"


def passes_luhn(digits: str) -> bool:
    weighted = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    ]
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


def reference_pii_spans(text: str | None) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def letters(frame):
    """Documents where Thornbury and Zx always co-occur with one email; 'write' and 'the' are common."""
    texts = [
        "write to Thornbury at t.b@mail.example, room Zx",
        "😀 the THORNBURY desk Zx: T.B@mail.example write soon",
        "Zx or t.b@mail.example reaches Thornbury, so write",
        *["A copied note for Quillon: q@mail.example"] * 5,
        *[f"write the report number {number}" for number in range(12)],
    ]
    return frame(DOCS_DDL, list(enumerate(texts)))


def test_pii_report_matches_reference(spark, corpus, documents):
    def build_expected_row(doc: dict) -> tuple:
        spans = reference_pii_spans(doc["text"])
        counts_by_kind = Counter(kind for kind, _, _ in spans)
        span_list = ",".join(":".join(map(str, span)) for span in spans)
        counts = [counts_by_kind[kind] for kind in ("email", "ip", "card", "phone")]
        # 'Ask' and 'or' occur only next to the identifiers in this document.
        terms = ["term:2:5", "term:27:29"] if doc["doc_id"] == 30 else []
        return (
            doc["doc_id"],
            *counts,
            digest(span_list),
            ",".join([span_list, *terms]),
            len(terms),
        )

    result_df = queries.personal_data(spark, corpus)
    assert Counter(rows(result_df)) == Counter(map(build_expected_row, documents))
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_pii_spans_match_reference_on_fuzzed_text(frame):
    fragments = (
        "a@b.c|@|.|-|+|%|_|x|😀| |  |(|)|1|25|256|007|1.2.3.4|+4420|7946 0958".split(
            "|"
        )
    )
    fragments += ["4111111111111111", "4111-1111", "99999999999999999999."]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 20_000,
        "a@" + "b." * 5000,
        "é 192.0.2.1 a@b.cd\n" * 1500,
    ]
    result_rows = find_personal_data(
        frame(DOCS_DDL, list(enumerate(texts))), frame(TERMS_DDL)
    ).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        assert [(s.kind, s.start, s.end) for s in row.spans] == reference_pii_spans(
            texts[row.doc_id]
        )


def test_disclosure_is_pointwise_mutual_information_over_information_content(letters):
    scores = dict(rows(compute_disclosure_scores(letters), "cue", "disclosure"))
    assert scores["thornbury"] == 1
    assert scores["write"] == pytest.approx(
        math.log((3 / 15) / (3 / 20)) / -math.log(3 / 20)
    )
    assert scores["quillon"] == 1


def test_only_documents_without_entity_lower_disclosure_score(frame, any_size):
    texts = [f"{verb} Marlowe Lane m@mail.example" for verb in ("ask", "tell", "thank")]
    texts += (
        [f"Marlowe Lane {'and on ' * 5} m@mail.example"] * 2
        + ["a lane"]
        + ["other"] * 14
    )
    scores = dict(
        rows(
            compute_disclosure_scores(frame(DOCS_DDL, list(enumerate(texts)))),
            "cue",
            "disclosure",
        )
    )
    assert scores["marlowe"] == 1
    assert scores["lane"] == pytest.approx(1 - math.log(3 / 4) / math.log(5 / 20))


def test_context_window_skips_other_identifiers(frame):
    texts = [
        f"far Marlowe 192.0.2.{n} m@mail.example 192.0.2.1{n} Lane off"
        for n in range(3)
    ]
    docs_df = frame(DOCS_DDL, list(enumerate([*texts, "other"])))
    assert rows(
        find_sensitive_terms(docs_df, DisclosureThresholds(window=1)), "term"
    ) == [("lane",), ("marlowe",)]


def test_sensitive_terms_are_generalised_or_removed(letters, any_size):
    sanitised = dict(rows(sanitise(letters, find_sensitive_terms(letters))))
    assert [sanitised[doc_id] for doc_id in (0, 1, 3, 8)] == [
        "write [REMOVED] th* [REMOVED] [EMAIL], [REMOVED] [REMOVED]",
        "😀 the th* [REMOVED] [REMOVED]: [EMAIL] write [REMOVED]",
        "[REMOVED] [REMOVED] [REMOVED] [REMOVED] [REMOVED]: [EMAIL]",
        "write the report number 0",
    ]


def test_lower_threshold_includes_lower_scoring_terms(letters):
    terms_df = find_sensitive_terms(letters, DisclosureThresholds(threshold=0.1))
    assert rows(terms_df.where("entity IS NULL"), "term") == [
        ("thornbury",),
        ("write",),
        ("zx",),
    ]


def test_masks_name_next_to_single_occurrence_identifier(frame, any_size):
    docs_df = frame(
        DOCS_DDL,
        [(1, "a note for Quillon: q@mail.example"), (2, "a quick note for all")],
    )
    assert rows(sanitise(docs_df, find_sensitive_terms(docs_df))) == [
        (1, "a note for qu*: [EMAIL]"),
        (2, "a quick note for all"),
    ]


def test_masks_low_support_term_only_in_documents_with_its_entity(frame, letters):
    texts = [
        "Quillon Q@mail.example",
        "Quillon left",
        "Quillon x@mail.example",
        "Thornbury left",
    ]
    sanitised_df = sanitise(
        frame(DOCS_DDL, list(enumerate(texts))), find_sensitive_terms(letters)
    )
    expected = ["[REMOVED] [EMAIL]", "Quillon left", "Quillon [EMAIL]", "th* left"]
    assert rows(sanitised_df) == list(enumerate(expected))


def test_masks_standalone_terms_without_double_masking_identifiers(frame):
    docs_df = frame(
        DOCS_DDL,
        [(1, "é Lee left"), (2, "lee@mail.example Lee"), (3, "+1 192.168.100.200")],
    )
    terms_df = frame(TERMS_DDL, [("lee", "le*")])
    result_rows = find_personal_data(docs_df, terms_df).collect()
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in result_rows}
    assert spans[1] == [(2, 5, "term", "le*")]
    assert spans[2] == [(0, 16, "email", "[EMAIL]"), (17, 20, "term", "le*")]
    assert rows(sanitise(docs_df, terms_df)) == [
        (1, "é le* left"),
        (2, "[EMAIL] le*"),
        (3, "[PHONE]"),
    ]


def test_sanitise_changes_only_personal_data(cluttered, documents):
    sanitised_df = sanitise(cluttered, find_sensitive_terms(cluttered))
    assert sanitised_df.columns == cluttered.columns
    assert set(rows(sanitised_df, *CONFLICTING_COLUMN_NAMES)) == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }
    before = Counter((doc["doc_id"], doc["text"]) for doc in documents)
    after = Counter(rows(sanitised_df, "doc_id", "text"))
    assert after.total() == before.total()
    masked = "😀 [REMOVED] [EMAIL] [REMOVED] [PHONE], [CARD] at [IP]."
    assert list(after - before) == [(30, masked)]
