import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from siftmill.llm import queries, word_vectors
from siftmill.llm.network import fit_network, fit_temperature
from siftmill.llm.quality_classifier import train_classifier
from siftmill.llm.tables import DOCUMENTS, LABELS
from siftmill.llm.word_vectors import learn_word_vectors
from siftmill.workspace import shared_folder
from tests.comparing import rows
from tests.llm.texts import DOCS_DDL, generate_text, read_table, write_table

LABELS_DDL = "doc_id BIGINT, label INT"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def get_pooled_features(frame, model, texts: list[str | None]) -> np.ndarray:
    pooled_df = model.pool(
        frame(DOCS_DDL, list(enumerate(texts))), list, "pooled ARRAY<FLOAT>"
    )
    return np.array([features for _, features in rows(pooled_df)])


def get_word_vectors(frame, model, words: list[str]) -> np.ndarray:
    return get_pooled_features(frame, model, words)[:, : model.dimensions]


@pytest.fixture(scope="module")
def sample_scores(spark, warehouse) -> list[tuple]:
    return rows(queries.quality_scores(spark, warehouse))


def test_predicts_held_out_labels(sample_scores, warehouse):
    labels = {
        label["doc_id"]: label["quality"] for label in read_table(warehouse, "labels")
    }
    assert len(sample_scores) == len(read_table(warehouse, "documents"))
    outcomes = []
    for doc_id, held_out, score, predicted in sample_scores:
        assert (held_out, predicted) == (is_held_out(doc_id), score >= 0.3)
        if held_out and doc_id in labels:
            outcomes.append((labels[doc_id], predicted))
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    prediction == label
                    for label, prediction in outcomes
                    if label == quality
                ]
            )
            >= 0.85
        )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_scores, warehouse, tmp_path
):
    docs_without_metadata = [
        {**doc, "lang": None, "source": "x"}
        for doc in read_table(warehouse, "documents")
    ]
    flipped_labels = [
        {**label, "quality": label["quality"] ^ is_held_out(label["doc_id"])}
        for label in read_table(warehouse, "labels")
    ]
    write_table(tmp_path, DOCUMENTS, docs_without_metadata)
    write_table(tmp_path, LABELS, flipped_labels)
    rerun_scores = rows(queries.quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in rerun_scores] == pytest.approx(
        [row[2] for row in sample_scores], abs=1e-3
    )


def test_edge_case_rows_and_labels_produce_valid_probabilities(
    frame, cluttered, documents
):
    labels_df = frame(
        LABELS_DDL, [(-6, 0), (-3, 0), (60, 1), (60, 1), (63, None), (None, 1), (1, 0)]
    )
    scores = rows(train_classifier(cluttered, labels_df).score(cluttered))
    assert len(scores) == len(documents)
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[-6] == pytest.approx(dict(scores)[-3])
    assert dict(scores)[-6] < 0.5 < dict(scores)[60]


def test_scores_default_to_one_half_without_labels(frame):
    docs_df = frame(DOCS_DDL, [(1, "some text"), (2, None)])
    assert rows(train_classifier(docs_df, frame(LABELS_DDL)).score(docs_df)) == [
        (1, 0.5),
        (2, 0.5),
    ]


def test_words_with_same_context_get_same_vector(frame):
    texts = ["the cat sleeps", "the dog sleeps", "prices fell sharply"] * 3
    model = learn_word_vectors(frame(DOCS_DDL, list(enumerate(texts))))
    cat, dog, fell = get_word_vectors(frame, model, ["cat", "dog", "fell"])
    assert cat @ dog == pytest.approx(1)
    assert abs(cat @ fell) < 0.5


def test_distinguishes_rare_words_with_similar_spelling(frame):
    docs_df = frame(DOCS_DDL, [(1, "the carpet lies"), (2, "a cabinet falls")])
    classifier = train_classifier(docs_df, frame(LABELS_DDL, [(1, 0), (2, 1)]))
    eval_df = frame(DOCS_DDL, [(1, "the carpet falls"), (2, "the cabinet falls")])
    (_, carpet_score), (_, cabinet_score) = rows(classifier.score(eval_df))
    assert carpet_score != pytest.approx(cabinet_score)


def test_pooled_vectors_do_not_depend_on_blocks_and_shards(frame):
    texts = ["a " * 500, None, *[generate_text(seed, 60) for seed in range(12)]]
    docs_df = frame(DOCS_DDL, list(enumerate(texts)))
    eval_texts = [*texts, "unseen"]
    baseline = get_pooled_features(frame, learn_word_vectors(docs_df), eval_texts)
    assert get_pooled_features(
        frame, learn_word_vectors(docs_df, block_bytes=300), eval_texts
    ) == pytest.approx(baseline)
    assert np.linalg.norm(baseline[0, :64]) == pytest.approx(1)
    assert baseline[0, -3:] == pytest.approx([np.log(501), np.log(2), 499 / 500])
    assert not baseline[1].any() and not baseline[-1, :-3].any()


def test_pooling_cleans_up_intermediate_tables(spark, frame):
    docs_df = frame(DOCS_DDL, [(seed, generate_text(seed, 60)) for seed in range(12)])
    model = learn_word_vectors(docs_df, block_bytes=1000)
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    existing_tables = set(shared_dir.glob("table-*"))
    pooled_df = model.pool(docs_df, list, "pooled ARRAY<FLOAT>", waves=2)
    new_table_columns = [
        spark.read.parquet(str(path)).columns
        for path in set(shared_dir.glob("table-*")) - existing_tables
    ]
    assert new_table_columns == [["doc_id", "pooled"]] * 2
    assert rows(pooled_df, "doc_id") == rows(docs_df, "doc_id")


def test_packed_keys_and_sums_are_exact_at_boundary_values():
    keys = np.array([0, 1, 2**63, 2**64 - 1], np.uint64)
    sums = np.array(
        [[0, 0, 0], [1, -1, 127], [128, -128, 256], [2**40, -(2**40), -127]]
    )
    row = pa.Table.from_batches([word_vectors._build_sums_row(0, keys, sums)])
    for copies in (1, 2):
        actual_keys, totals = word_vectors._sum_by_key(
            pa.concat_tables([row] * copies), 3
        )
        assert (actual_keys.tolist(), totals.tolist()) == (
            keys.tolist(),
            (copies * sums).tolist(),
        )


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    labels = (rng.random(6000) < true_probs).astype(float)
    predicted_probs = fit_network(
        features[:5000], labels[:5000], 16, seed=0
    ).probabilities(features[5000:])
    assert np.abs(predicted_probs - true_probs[5000:]).mean() < 0.04


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
