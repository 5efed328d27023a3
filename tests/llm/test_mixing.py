from collections import Counter, defaultdict
from itertools import cycle

import pytest

from siftmill.llm import queries
from siftmill.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources
from tests.comparing import get_physical_plan, rows
from tests.llm.texts import words

SOURCE_DOCS_DDL = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS_DDL = "source STRING, weight DOUBLE"


def reference_targets(sizes: dict, weights: dict, volume: float) -> dict:
    targets, remaining = {}, volume * sum(sizes.values())
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in targets
        )
        shares = {
            s: remaining * weights[s] / uncapped_weight
            for s in sizes
            if s not in targets
        }
        capped = {
            s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


@pytest.fixture(scope="module")
def even_sources(frame):
    """Return four equally sized sources, each with 100 ten-word documents."""
    return frame(
        SOURCE_DOCS_DDL,
        [(doc_id, f"w{doc_id} " * 10, "abcd"[doc_id % 4]) for doc_id in range(400)],
    )


@pytest.fixture(scope="module")
def small_mix(frame, even_sources):
    weights_df = frame(
        WEIGHTS_DDL,
        [("a", 53.0), ("b", 24.0), ("c", 23.0), ("d", 0.0), ("absent", 9.0)],
    )
    config = MixConfig(volume=0.25, block_words=25, shard_blocks=7, seed=1)
    return mix_sources(even_sources, weights_df, config)


def test_source_totals_are_within_one_block_of_capped_targets(spark, corpus, documents):
    sizes = Counter()
    for doc in documents:
        sizes[doc["source"]] += len(words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), 1.5)

    result_df = queries.source_mix(spark, corpus)
    actual = result_df.collect()
    sampled_words = Counter()
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert Counter(row[:2] for row in actual) == Counter(
        (doc["doc_id"], len(words(doc["text"]))) for doc in documents
    )
    assert all(
        abs(sampled_words[source] - targets[source]) < queries.MIX_CONFIG.block_words
        for source in sizes
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_block_quotas_match_sainte_lague_allocation(small_mix):
    weights = {"a": 53, "b": 24, "c": 23}
    allocated = Counter()
    expected = Counter()
    for block_index in range(40):
        selected_source = max(
            weights, key=lambda source: weights[source] / (2 * allocated[source] + 1)
        )
        allocated[selected_source] += 1
        expected[block_index // 7, selected_source] += 1
    assert rows(small_mix.quotas) == sorted(
        (*key, n_blocks) for key, n_blocks in expected.items()
    )
    assert [expected[0, source] for source in "abc"] == [3, 2, 2]


def test_spans_fill_quotas_with_equal_non_overlapping_blocks(small_mix):
    block_sizes, word_usage = Counter(), Counter()
    for span in small_mix.spans.collect():
        block_sizes[span.shard, span.source, span.block] += span.n_words
        word_usage.update(
            (span.row_id, span.first_word + offset) for offset in range(span.n_words)
        )
    assert set(block_sizes.values()) == {25}
    assert set(word_usage.values()) == {1}
    quotas = Counter(key[:2] for key in block_sizes)
    assert rows(small_mix.quotas) == sorted(
        (*key, count) for key, count in quotas.items()
    )


def test_whole_document_sampling_rounds_only_at_boundaries(small_mix):
    doc_counts = Counter(row.source for row in small_mix.whole_documents().collect())
    assert doc_counts.keys() == {"a", "b", "c"}
    assert all(
        abs(doc_counts[source] - target) <= 2
        for source, target in zip("abc", (53, 24, 23))
    )


def test_sampling_depends_on_seed_but_not_partitioning(
    frame, even_sources, as_if_large
):
    weights_df = frame(WEIGHTS_DDL, [("a", 1.0), ("b", 3.0)])

    def collect_usage(docs_df, seed):
        config = MixConfig(volume=0.5, block_words=16, seed=seed)
        return rows(
            mix_sources(docs_df, weights_df, config).usage(),
            "source",
            "row.doc_id",
            "taken",
        )

    baseline = collect_usage(even_sources, 0)
    assert (
        baseline
        == collect_usage(even_sources.repartition(5), 0)
        != collect_usage(even_sources, 1)
    )
    usage_by_source = defaultdict(list)
    for source, _, sampled_words in baseline:
        usage_by_source[source].append(sampled_words)
    assert max(usage_by_source["a"]) == min(usage_by_source["b"]) == 10


def test_excess_volume_oversamples_rows_up_to_repeat_limit(cluttered, documents):
    mix = mix_sources(
        cluttered,
        assign_cyclic_weights(cluttered, [1]),
        MixConfig(volume=9, block_words=1),
    )
    sampled_df = mix.whole_documents()
    assert sampled_df.columns == cluttered.columns
    non_empty_docs = [
        (doc["doc_id"], doc["text"]) for doc in documents if words(doc["text"])
    ]
    assert Counter(rows(sampled_df, "doc_id", "text")) == Counter(non_empty_docs * 2)


def test_mix_config_requires_positive_sizes():
    with pytest.raises(ValueError, match="positive"):
        MixConfig(block_words=0)
