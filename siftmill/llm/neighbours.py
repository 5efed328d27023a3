"""Approximate nearest-neighbour search by inner product, using one-bit quantisation.

Queries and indexed vectors are hash-partitioned into blocks, and each pair of blocks forms a
*tile*, a bounded unit of work. Within a tile, every inner product is estimated from the binary
codes. Only vectors whose upper bound reaches a query's top exact scores are reranked, and each
tile emits only its top k results per query.

Rows are dropped if the id is null, or if the vector is null, all zeros, or contains a null or
non-finite component. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
zero-padded. Score ties are broken by ascending id. Other columns are ignored. The result is empty
if there are no queries or no candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from siftmill.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    map_groups,
    sum_over_partitions,
)
from siftmill.llm.bit_codes import Quantiser
from siftmill.workers import Batches, map_batches
from siftmill.workspace import materialize_as_table

_QUERY_BATCH_SIZE = 32
_RERANK_BATCH_VALUES = 2**19

# Relative tolerance added to the upper bounds, because estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``size`` materialized vectors.

    ``entries`` has the columns ``vec_id``, ``embedding``, ``code`` and ``corrections``.
    """

    entries: DataFrame
    size: int
    quantiser: Quantiser


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for valid rows, deduplicated by id."""
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(embedding, lambda value: value != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min(embedding).alias("embedding"))


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> VectorIndex:
    """Build an index by quantising the valid vectors relative to their centroid."""
    valid_vectors = materialize_as_table(filter_valid_vectors(vectors))
    size, dim = valid_vectors.agg(
        count("*"), coalesce(F.max(F.size("embedding")), lit(1))
    ).first()

    def sum_embeddings(batches: Batches) -> np.ndarray:
        sums = (_to_matrix(batch["embedding"], dim).sum(axis=0) for batch in batches)
        return sum(sums, np.zeros(dim))

    centroid = sum_over_partitions(valid_vectors, sum_embeddings, dim) / max(size, 1)
    quantiser = Quantiser.around(centroid, min_bits, seed)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            codes, corrections = quantiser.encode(_to_matrix(batch["embedding"], dim))
            row_offsets = np.arange(len(batch) + 1)
            encoded = batch.append_column(
                "code", to_binary_array(codes.ravel(), row_offsets * codes.shape[1])
            )
            yield encoded.append_column(
                "corrections", to_list_array(corrections.ravel(), row_offsets * 3)
            )

    schema = (
        "vec_id BIGINT, embedding ARRAY<DOUBLE>, code BINARY, corrections ARRAY<DOUBLE>"
    )
    return VectorIndex(
        materialize_as_table(map_batches(valid_vectors, encode, schema)),
        size,
        quantiser,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    deviations: float = 2.5,
    block_values: int = 2**20,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact ``score``, excluding the query's own id.
    A true neighbour is missed only if its score is underestimated by more than ``deviations``
    standard deviations, so 2.5 gives over 99% recall. Each block holds up to about ``block_values``
    vector components; smaller blocks are used if cores would otherwise be idle.
    """
    valid_queries = materialize_as_table(filter_valid_vectors(queries))
    quantiser = index.quantiser
    block_rows = max(block_values // len(quantiser.centre), 1)
    n_query_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_index_blocks = math.ceil(
        max(index.size / block_rows, parallelism / n_query_blocks)
    )

    id_hash = xxhash64("vec_id")
    index_tile_ids = sequence(
        pmod(id_hash, n_index_blocks),
        lit(n_query_blocks * n_index_blocks - 1),
        lit(n_index_blocks),
    )
    query_tile_ids = sequence(
        pmod(id_hash, n_query_blocks) * n_index_blocks,
        (pmod(id_hash, n_query_blocks) + 1) * n_index_blocks - 1,
    )
    tiles = index.entries.withColumn("tile", explode(index_tile_ids)).unionByName(
        valid_queries.withColumn("tile", explode(query_tile_ids)),
        allowMissingColumns=True,
    )
    candidates = map_groups(
        tiles,
        "tile",
        lambda tile: _search_tile(tile, quantiser, k, deviations),
        "query_id BIGINT, vec_id BIGINT, score DOUBLE",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding or truncating each row to ``width``.

    Truncation is safe because the extra components would only be multiplied by zero padding.
    """
    values, offsets = flatten_lists(lists)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(lists), sizes.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]


def _search_tile(
    tile: pa.Table, quantiser: Quantiser, k: int, deviations: float
) -> pa.RecordBatch:
    is_query = tile["code"].is_null()
    dim = len(quantiser.centre)
    query_table = tile.filter(is_query)
    entries = tile.filter(pc.invert(is_query)).sort_by("vec_id")
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["embedding"], dim)
    codes = flatten_bytes(entries["code"].combine_chunks())[0]
    signs = quantiser.signs(codes.reshape(-1, quantiser.rotation.shape[1] // 8))
    corrections = _to_matrix(entries["corrections"], 3)

    results = [(ids[:0], ids[:0], np.zeros(0))]
    for batch in (
        query_table.combine_chunks().to_batches(_QUERY_BATCH_SIZE) if len(ids) else ()
    ):
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_matrix(batch["embedding"], dim)
        estimates, errors = quantiser.estimate(queries, signs, corrections)
        upper_bounds = (
            estimates + deviations * errors + _ROUNDING_TOLERANCE * np.abs(estimates)
        )
        rows, columns = np.nonzero(
            _select_rerank_candidates(queries, vectors, estimates, upper_bounds, k)
        )
        non_self_mask = query_ids[rows] != ids[columns]
        rows = rows[non_self_mask]
        columns = columns[non_self_mask]
        scores = _exact_dot_products(queries, vectors, rows, columns)
        order = np.lexsort((-scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append((query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]))
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _select_rerank_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a boolean mask of the query-vector pairs to rerank.

    Selects a shortlist of the highest estimates, plus every pair whose upper bound reaches the
    shortlist's ``k + 1``-th best exact score. The extra rank allows for a self-match.
    """
    shortlist_size = min(3 * (k + 1), len(vectors))
    rows = np.repeat(np.arange(len(queries)), shortlist_size)
    columns = np.argpartition(estimates, -shortlist_size, axis=1)[
        :, -shortlist_size:
    ].ravel()
    scores = np.sort(
        _exact_dot_products(queries, vectors, rows, columns).reshape(
            -1, shortlist_size
        ),
        axis=1,
    )
    candidate_mask = upper_bounds >= scores[:, -min(k + 1, shortlist_size), None]
    candidate_mask[rows, columns] = True
    return candidate_mask


def _exact_dot_products(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact dot products for the selected query-vector pairs.

    Unlike matrix multiplication, this gives bit-identical results for identical pairs.
    """
    scores = np.empty(len(rows))
    batch_size = max(_RERANK_BATCH_VALUES // vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[rows[batch]] * vectors[columns[batch]]).sum(axis=1)
    return scores
