"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated before the search, so exact copies are handled first. The top levels
of a vantage-point tree partition the fingerprints into overlapping shards, and each task builds
the remaining levels for its shard. The top levels are fitted on a sample, which affects shard
balance but never which pairs are found. Each connected component of similar fingerprints forms one
duplicate group.

Null and empty texts have fingerprint zero and are matched like any other text. A group's id is its
smallest document id, and is null only if all its ids are null. Deduplication keeps that document,
breaking ties by text hash and keeping one copy of duplicate rows. Empty input produces no rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    transform,
    xxhash64,
)

from siftmill.llm import vantage
from siftmill.llm.batches import (
    flatten_lists,
    map_groups,
    offsets_to_row_indices,
    slice_batches,
)
from siftmill.llm.columns import (
    DOC_KEY_COLUMNS,
    ascii_lower,
    index_range,
    wrap_with_doc_key,
    let,
    extract_words,
)
from siftmill.llm.components import find_connected_components, merge_labels
from siftmill.operators.joins import lookup_join
from siftmill.workers import Batches, map_batches
from siftmill.workspace import materialize_as_table

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_MAX_BATCH_SHINGLES = 2**18
_MAX_BATCH_ROWS = 1024

_SAMPLES_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 2**20


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for near-duplicate detection.

    Two texts match if the fingerprints of their ``shingle_words``-word shingles differ in at most
    ``max_bits`` bits.

    ``shard_points`` is the target number of fingerprints per shard and does not affect results.
    Shards exceed it once the sample reaches its limit of about a million fingerprints.
    """

    shingle_words: int = 3
    max_bits: int = 2
    shard_points: int = 4096


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after
    ASCII lowercasing. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches(
            batches, "hashes", _MAX_BATCH_SHINGLES, _MAX_BATCH_ROWS
        ):
            fingerprints = pa.array(_majority_bits(*flatten_lists(batch["hashes"])))
            yield batch.select(DOC_KEY_COLUMNS).append_column(
                "fingerprint", fingerprints
            )

    hashes = let(
        extract_words(ascii_lower("row.text")),
        lambda w: _shingle_hashes(w, shingle_words),
    )
    hashed = wrap_with_doc_key(docs).select(*DOC_KEY_COLUMNS, hashes.alias("hashes"))
    return map_batches(
        hashed,
        fingerprint_batches,
        "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT",
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each matching pair of distinct fingerprints once, as ``larger`` and ``smaller``."""

    def find_pairs(points: np.ndarray) -> list[np.ndarray]:
        pairs = [
            (points[:0], points[:0]),
            *vantage.find_pairs_within_radius(points, config.max_bits),
        ]
        return [np.concatenate(side) for side in zip(*pairs)]

    return (
        _search_shards(fingerprints, config, find_pairs)
        .toDF("larger", "smaller")
        .distinct()
    )


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns the ``compute_fingerprints`` columns plus ``component_id`` and ``is_first``, which flags
    the group's representative document.
    """

    def find_component_edges(points: np.ndarray) -> list[np.ndarray]:
        labels = np.arange(len(points))
        for pair in vantage.find_pairs_within_radius(points, config.max_bits):
            labels = merge_labels(labels, *map(points.searchsorted, pair))
        non_roots = np.flatnonzero(labels != np.arange(len(points)))
        return [points[non_roots], points[labels[non_roots]]]

    fingerprints = materialize_as_table(
        compute_fingerprints(docs, config.shingle_words)
    )
    edges = _search_shards(fingerprints, config, find_component_edges)
    roots = find_connected_components(edges).toDF("fingerprint", "root")
    with_roots = lookup_join(fingerprints, roots, ["fingerprint"]).withColumns(
        {
            "root": coalesce("root", "fingerprint"),
            "rank": struct(isnull("doc_id").alias("lacks_id"), *DOC_KEY_COLUMNS),
        }
    )
    # Most groups contain a single document and can be left out of the lookup table.
    group_stats = with_roots.groupBy("root").agg(
        F.min("rank").alias("first"), count("*").alias("rows")
    )
    min_rank = coalesce("first", "rank")
    return lookup_join(
        with_roots, group_stats.filter(col("rows") > 1), ["root"]
    ).select(
        *fingerprints.columns,
        min_rank.doc_id.alias("component_id"),
        (min_rank == col("rank")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all its columns unchanged."""
    key_counts = (
        group_near_duplicates(docs, config)
        .groupBy(*DOC_KEY_COLUMNS, "is_first")
        .count()
    )
    duplicate_keys = materialize_as_table(
        key_counts.filter(~col("is_first") | (col("count") > 1))
    )
    rows = wrap_with_doc_key(docs)
    unique_rows = lookup_join(
        rows,
        duplicate_keys.select(*DOC_KEY_COLUMNS),
        DOC_KEY_COLUMNS,
        "anti",
        null_safe=True,
    )
    tied_rows = lookup_join(
        rows,
        duplicate_keys.filter("is_first").select(*DOC_KEY_COLUMNS),
        DOC_KEY_COLUMNS,
        "semi",
        null_safe=True,
    )
    deduplicated = tied_rows.groupBy(*DOC_KEY_COLUMNS).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_rows.union(deduplicated).select("row.*")


def _shingle_hashes(words: Column, size: int) -> Column:
    def build_shingle(start: Column) -> Column:
        return concat_ws(" ", *[get(words, start + offset) for offset in range(size)])

    num_shingles = greatest(F.size(words) - size + 1, least(F.size(words), lit(1)))
    return transform(
        index_range(num_shingles), lambda start: xxhash64(build_shingle(start))
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes.

    Counts byte values, which takes an eighth of the work of counting individual bits.
    """
    sizes = np.diff(offsets)
    bin_offsets = offsets_to_row_indices(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(sizes) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<i8").view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > sizes[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def _search_shards(
    fingerprints: DataFrame,
    config: SimHashConfig,
    search_fn: Callable[[np.ndarray], list[np.ndarray]],
) -> DataFrame:
    """Run ``search_fn`` on each shard's sorted points and return (``node``, ``parent``) edges."""
    points = materialize_as_table(fingerprints.select("fingerprint").distinct())
    sample_hash = xxhash64("fingerprint")
    candidates = points.filter(
        pmod(sample_hash, lit(config.shard_points)) < _SAMPLES_PER_SHARD
    )
    sample = (
        candidates.orderBy(sample_hash)
        .limit(_MAX_SAMPLE_SIZE)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    tree = fingerprints.sparkSession.sparkContext.broadcast(
        vantage.fit_tree(sample, config.max_bits, _SAMPLES_PER_SHARD)
    )

    def assign_shards(batches: Batches) -> Batches:
        for batch in batches:
            leaf_ids, members = zip(
                *vantage.assign_to_leaves(tree.value, batch["fingerprint"].to_numpy())
            )
            shard_ids = np.repeat(leaf_ids, [len(points) for points in members])
            yield pa.record_batch(
                {"shard": shard_ids, "fingerprint": np.concatenate(members)}
            )

    def search_shard(shard: pa.Table) -> pa.RecordBatch:
        return pa.record_batch(
            search_fn(np.sort(shard["fingerprint"].to_numpy())), ["node", "parent"]
        )

    sharded = map_batches(points, assign_shards, "shard BIGINT, fingerprint BIGINT")
    return map_groups(sharded, "shard", search_shard, "node BIGINT, parent BIGINT")
