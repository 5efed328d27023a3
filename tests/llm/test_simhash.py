import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from siftmill.llm import queries, vantage
from siftmill.llm.components import find_connected_components
from siftmill.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparing import rows
from tests.llm.texts import DOCS_DDL, ascii_lower, generate_text, words


def reference_fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(docs: list[tuple], max_bits: int = 2) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]

    def find_min_reachable_id(start: int) -> int | None:
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            neighbours = {
                p
                for _, p in fingerprints
                for q in frontier
                if (p ^ q).bit_count() <= max_bits
            }
            frontier = neighbours - visited
        return min(
            (
                doc_id
                for doc_id, p in fingerprints
                if p in visited and doc_id is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{p:016x}", find_min_reachable_id(p)) for doc_id, p in fingerprints
    )


def clustered_points() -> np.ndarray:
    """Generate random 64-bit points, near duplicates of some of them, and one dense cluster."""
    rng = np.random.default_rng(0)
    points = rng.integers(-(2**63), 2**63, 1500)
    flip_masks = np.bitwise_xor.reduce(1 << rng.integers(64, size=(2, 700)))
    dense_cluster = points[0] ^ rng.integers(2**12, size=800) << 52
    return np.unique(np.concatenate([points, points[:700] ^ flip_masks, dense_cluster]))


def reference_pairs(points: np.ndarray, radius: int) -> set[tuple]:
    larger, smaller = np.nonzero(
        np.tril(vantage.hamming_distances(points[:, None], points) <= radius, -1)
    )
    return set(zip(points[larger].tolist(), points[smaller].tolist()))


def test_groups_match_reference_on_edge_cases(spark, corpus, documents):
    expected = reference_groups([(doc["doc_id"], doc["text"]) for doc in documents])
    assert Counter(rows(queries.near_duplicate_groups(spark, corpus))) == expected


def test_groups_near_duplicates_transitively_across_shards(frame, as_if_large):
    rng = random.Random(0)
    tokens = words(generate_text(0, 200))
    docs = []
    for doc_id in rng.sample(range(200), 200):
        tokens[rng.randrange(len(tokens))] = f"edit{doc_id}"
        docs.append((doc_id, " ".join(tokens)))
    groups_df = group_near_duplicates(
        frame(DOCS_DDL, docs), SimHashConfig(max_bits=4, shard_points=64)
    )
    expected = sorted(
        (doc_id, component) for doc_id, _, component in reference_groups(docs, 4)
    )
    assert rows(groups_df, "doc_id", "component_id") == expected
    assert 1 < len({component for _, component in expected}) < 100


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_vp_tree_pairs_match_brute_force(radius):
    points = clustered_points()
    batches = vantage.find_pairs_within_radius(points, radius)
    actual = {
        pair
        for larger, smaller in batches
        for pair in zip(larger.tolist(), smaller.tolist())
    }
    assert actual == reference_pairs(points, radius)


def test_vp_tree_prunes_most_comparisons():
    points = np.unique(np.random.default_rng(0).integers(-(2**63), 2**63, 20_000))
    leaves = vantage.assign_to_leaves(vantage.fit_tree(points, 2, 256), points)
    assert sum(len(leaf) ** 2 for _, leaf in leaves) < 0.1 * len(points) ** 2


def test_overlapping_shards_yield_each_pair_exactly_once(frame):
    points = clustered_points()
    fingerprints_df = frame(
        "fingerprint BIGINT", [(point,) for point in points.tolist() * 2]
    )
    pairs_df = find_near_duplicate_pairs(
        fingerprints_df, SimHashConfig(shard_points=200)
    )
    assert rows(pairs_df) == sorted(reference_pairs(points, 2))


def test_long_randomly_ordered_chain_forms_one_component(frame):
    chain = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(51, 50)] * 2
    roots_df = find_connected_components(frame("node BIGINT, parent BIGINT", edges))
    assert rows(roots_df) == [*((node, 0) for node in range(1, 40)), (51, 50)]


def test_deduplication_keeps_one_complete_row_per_group(cluttered, documents):
    deduplicated_df = drop_near_duplicates(cluttered)
    groups = reference_groups([(doc["doc_id"], doc["text"]) for doc in documents])
    assert deduplicated_df.columns == cluttered.columns
    id_with_two_texts = documents[-4]["doc_id"]
    expected = [*{component for _, _, component in groups}, id_with_two_texts]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)
    assert set(rows(deduplicated_df)) <= set(rows(cluttered))
