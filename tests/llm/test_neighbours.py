import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from siftmill.llm import queries
from siftmill.llm.bit_codes import Quantiser
from siftmill.llm.neighbours import build_index, search
from tests.comparing import rows
from tests.llm.texts import read_table

VECTORS_DDL = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def recall(results: list[tuple], vectors: dict[int, list[float]], k: int) -> float:
    """Return recall@k against brute-force search, also checking ranks, order and exact scores."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    hits = 0
    for query_id in query_ids:
        exact_scores = dict(zip(ids.tolist(), matrix @ vectors[query_id]))
        del exact_scores[query_id]
        _, ranks, neighbours, scores = zip(
            *[row for row in results if row[0] == query_id]
        )
        assert list(ranks) == list(range(1, k + 1))
        assert list(scores) == sorted(scores, reverse=True)
        assert list(scores) == pytest.approx(
            [exact_scores[vec_id] for vec_id in neighbours], abs=1e-11
        )
        hits += len(
            set(neighbours) & set(sorted(exact_scores, key=exact_scores.get)[-k:])
        )
    return hits / (k * len(query_ids))


def test_recall_on_sample_data(spark, warehouse):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(warehouse, "embeddings")
    }
    assert (
        recall(rows(queries.nearest_neighbours(spark, warehouse)), vectors, 20) >= 0.99
    )


def test_recall_with_many_tiles_varying_norms_and_one_bit_per_dimension(frame):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(4400, 64)) + 0.5) * rng.lognormal(0, 0.3, (4400, 1))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = frame(VECTORS_DDL, list(vectors.items()))
    index = build_index(vectors_df, min_bits=1)
    neighbours_df = search(
        index, vectors_df.filter("vec_id % 20 = 0"), 5, block_values=64 * 200
    )
    assert recall(rows(neighbours_df), vectors, 5) >= 0.98


def test_search_returns_k_neighbours_even_if_error_bounds_are_violated(frame):
    vectors_df = frame(
        VECTORS_DDL,
        list(enumerate(np.random.default_rng(0).normal(size=(400, 4)).tolist())),
    )
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0"), 5, deviations=-99
    )
    assert rows(neighbours_df, "rank") == [(rank,) for rank in range(1, 6)]


def test_estimates_are_unbiased_with_calibrated_standard_deviations():
    vectors = np.random.default_rng(0).normal(1, 2, (600, 48))
    quantiser = Quantiser.around(vectors.mean(axis=0), 128, seed=0)
    codes, corrections = quantiser.encode(vectors[100:])
    estimates, std_devs = quantiser.estimate(
        vectors[:100], quantiser.signs(codes), corrections
    )
    z_scores = (estimates - vectors[:100] @ vectors[100:].T) / std_devs
    assert codes.shape == (500, 16)
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.05)


def test_search_skips_invalid_vectors_and_returns_all_candidates_if_fewer_than_k(frame):
    vectors_df = frame(
        VECTORS_DDL,
        [
            (0, [1.0, 2.0]),
            *[(1, [3.0, 0.0])] * 2,
            (1, [4.0, 4.0]),
            (2, [-1.0]),
            (3, [1.0, 1.0, 9.0]),
            (None, [5.0, 5.0]),
            *enumerate(
                [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]],
                4,
            ),
        ],
    ).withColumns({name: lit(name) for name in ("code", "tile", "score", "rank")})
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 3"), 20
    )
    assert rows(neighbours_df) == [(0, 1, 1, 3.0), (0, 2, 3, 3.0), (0, 3, 2, -1.0)]


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(frame):
    vectors_df = frame(
        VECTORS_DDL, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)]
    )
    neighbours_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id IN (1, 200)"),
        3,
        block_values=300,
    )
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (200, 1, 0), (200, 2, 1), (200, 3, 2)]
    assert rows(neighbours_df, "query_id", "rank", "vec_id") == expected
