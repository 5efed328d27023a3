import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from siftmill.llm import queries
from siftmill.llm.language_model import score_texts, train_language_model
from siftmill.llm.log_bilinear import LogBilinear
from siftmill.llm.vocabulary import END_TOKEN
from tests.comparing import rows
from tests.llm.texts import DOCS_DDL, ascii_lower, words


def tokens(text: str | None) -> list[str]:
    return [*words(ascii_lower(text)), END_TOKEN]


def is_held_out(doc: dict) -> bool:
    return (
        doc["doc_id"] is not None and zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1
    )


def test_counts_and_base_scores_match_unigram_reference(spark, corpus, documents):
    counts = Counter(
        t for doc in documents if not is_held_out(doc) for t in tokens(doc["text"])
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc: dict) -> tuple:
        doc_tokens = tokens(doc["text"])
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        n_in_vocab = sum(token in counts for token in doc_tokens)
        return (
            doc["doc_id"],
            is_held_out(doc),
            len(doc_tokens),
            n_in_vocab,
            counts.total(),
            round(base_score, 5),
        )

    actual = queries.language_model_scores(spark, corpus).collect()
    assert Counter((*row[:5], round(row.base_score, 5)) for row in actual) == Counter(
        map(build_expected_row, documents)
    )


def test_scores_equal_sum_of_token_log_probabilities(cluttered, documents):
    model = train_language_model(
        cluttered.filter("doc_id > 40"), words=30, classes=16, dimensions=8
    )
    counts = Counter(dict(model.counts.collect()))

    def compute_reference_score(text: str | None) -> float:
        doc_tokens = tokens(text)
        symbols = [0, 0, *model.alphabet.symbols(pa.array(doc_tokens))]
        contexts = np.array([symbols[i : i + 2] for i in range(len(doc_tokens))])
        in_class_probs = [
            (counts[t] + 0.5) / model.masses[s] for t, s in zip(doc_tokens, symbols[2:])
        ]
        symbol_log_probs = model.network.log_probabilities(
            contexts, np.array(symbols[2:])
        )
        return (symbol_log_probs.sum() + np.log(in_class_probs).sum()) / math.log(10)

    actual = [
        score
        for (score,) in rows(score_texts(cluttered, model, shared_words=50), "score")
    ]
    assert actual == pytest.approx(
        sorted(compute_reference_score(doc["text"]) for doc in documents)
    )


def test_noise_contrastive_training_recovers_known_distribution():
    rng = np.random.default_rng(0)
    contexts = rng.integers(6, size=(150_001, 2))
    random_targets = rng.integers(6, size=len(contexts))
    targets = np.where(rng.random(len(contexts)) < 0.7, contexts[:, 0], random_targets)
    network = LogBilinear.untrained(np.full(6, 1 / 6), 8, seed=0)
    network.learn(contexts, targets, 0, rng)

    probabilities = np.exp(
        network.log_probabilities(np.tile([4, 1], (6, 1)), np.arange(6))
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities == pytest.approx(
        [0.05, 0.05, 0.05, 0.05, 0.75, 0.05], abs=0.03
    )


def test_word_order_affects_model_score_but_not_unigram_score(frame):
    rng = random.Random(0)
    word_groups = ["the a this", "cat dog bird", "sees likes hears", "fish seeds bones"]
    sentences = [
        " ".join(rng.choice(group.split()) for group in word_groups * 5)
        for _ in range(900)
    ]
    model = train_language_model(
        frame(DOCS_DDL, list(enumerate(sentences))).coalesce(2), classes=4
    )
    eval_df = frame(DOCS_DDL, [(1, "The cat sees bones"), (2, "bones sees cat the")])
    grammatical, reordered = score_texts(eval_df, model).orderBy("doc_id").collect()
    assert grammatical.base_score == pytest.approx(reordered.base_score)
    assert grammatical.score > grammatical.base_score > reordered.score


def test_empty_training_set_gives_uniform_symbol_distribution(frame):
    model = train_language_model(frame(DOCS_DDL), classes=9)
    (scored_row,) = score_texts(frame(DOCS_DDL, [(1, "two words")]), model).collect()
    assert tuple(scored_row) == pytest.approx((1, 3, 0, 0, -3, 10), abs=1e-5)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, warehouse):
    held_out = (
        queries.language_model_scores(spark, warehouse).filter("held_out").collect()
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
    assert sum(row.score - row.base_score for row in held_out) > 0
