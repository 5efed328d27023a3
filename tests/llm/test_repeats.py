import random
from collections import Counter

import pytest
import xxhash

from siftmill.llm import queries
from siftmill.llm.repeats import level_lengths, remove_repeats
from tests.comparing import rows
from tests.llm.texts import DOCS_DDL, digest, generate_text, read_table, words


def reference_repeat_removal(docs: list[tuple], window: int) -> Counter:
    """Return a multiset of (doc ID, word count, removed word count, remaining text), one per row."""

    def get_sort_key(doc: tuple) -> tuple:
        text_hash = xxhash.xxh64_digest(doc[1] or "", 42)
        return doc[0] is None, doc[0], int.from_bytes(text_hash, signed=True)

    seen_ngrams, results = set(), {}
    for doc in sorted(set(docs), key=get_sort_key):
        doc_words, removed_positions = words(doc[1]), set()
        for start in range(len(doc_words) - window + 1):
            ngram = tuple(doc_words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        remaining_text = " ".join(
            word for i, word in enumerate(doc_words) if i not in removed_positions
        )
        results[doc] = doc[0], len(doc_words), len(removed_positions), remaining_text
    return Counter(results[doc] for doc in docs)


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(n) for n in (1, 20, 50)] == [
        [1],
        [5, 10, 20],
        [7, 13, 25, 50],
    ]
    with pytest.raises(ValueError, match="at least one"):
        level_lengths(0)


def test_repeat_removal_matches_reference_on_sample_data(spark, warehouse):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_table(warehouse, "documents")]
    expected = [
        (*row[:3], digest(row[3])) for row in reference_repeat_removal(docs, 20)
    ]
    assert rows(queries.repeated_passages(spark, warehouse)) == sorted(expected)
    assert any(n_removed for _, _, n_removed, _ in expected)


def test_repeat_removal_matches_reference_on_edge_case_rows(
    cluttered, documents, any_size
):
    deduplicated_df = remove_repeats(cluttered, 20, chunk_bytes=4000).drop("spans")
    docs = [(doc["doc_id"], doc["text"]) for doc in documents]
    assert Counter(rows(deduplicated_df)) == reference_repeat_removal(docs, 20)


@pytest.mark.parametrize("window", [1, 3, 9, 15])
def test_repeat_removal_matches_reference_with_two_word_vocabulary(frame, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(70)]
    docs = [(rng.choice([None, *range(60)]), text) for text in texts] * 2
    deduplicated_df = remove_repeats(
        frame(DOCS_DDL, docs), window, chunk_bytes=300
    ).drop("spans")
    assert Counter(rows(deduplicated_df)) == reference_repeat_removal(docs, window)


def test_spans_cover_only_repeats_of_at_least_window_length(frame):
    tokens = [f"w{i}" for i in range(40)]
    token_lists = [
        tokens,
        ["x", *tokens[:19], "y"],
        ["x", *tokens[5:25], "y"],
        ["z"] * 22,
    ]
    deduplicated_df = remove_repeats(
        frame(DOCS_DDL, list(enumerate(map(" ".join, token_lists))))
    )
    spans = [
        list(map(tuple, row.spans))
        for row in deduplicated_df.orderBy("doc_id").collect()
    ]
    assert spans == [[], [], [(1, 21)], [(1, 22)]]


def test_corpus_without_repeats_is_unchanged(frame):
    docs = [(1, generate_text(1, 30)), (2, generate_text(2, 30))]
    assert rows(remove_repeats(frame(DOCS_DDL, docs)), "doc_id", "text") == docs
