"""Word vectors trained by random indexing, and pooled into one vector per text.

Every word gets a fixed, sparse *index vector* with a few random entries of +1 or -1. Its word
vector is the sum of its neighbours' index vectors over the corpus: a random projection of the
co-occurrence matrix, which is never materialized. See Sahlgren, "An introduction to random
indexing". A rare word has little context, and context does not capture script, case or
punctuation, so each spelling class also learns a vector, added to its words' with equal weight.

Words are identified by a 64-bit *key*, a hash of all their bytes. The vocabulary is partitioned
by key into *shards*, and texts are batched into *blocks*. Each block and shard exchange one
serialized message of deduplicated words, so frequent words cause no skew and no task holds the
whole vocabulary.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from siftmill.llm.batches import (
    flatten_bytes,
    map_groups,
    offsets_to_row_indices,
    mix64,
    slice_batches,
)
from siftmill.llm.vocabulary import WordSplitter, spelling_hashes
from siftmill.workers import Batches, map_batches
from siftmill.workspace import materialize_as_table, temporary_table

BLOCK_BYTES = 2**23

_WORD_SPLITTER = WordSplitter()
_INDEX_ENTRIES = 4
_BLOCKS_PER_TASK = 4
_SUMS_SCHEMA = "shard BIGINT, names BINARY, sums BINARY"
_RESPONSE_SCHEMA = "block BIGINT, shard BIGINT, sums BINARY"
_BLOCK_SCHEMA = "content BINARY, requests ARRAY<STRUCT<shard: BIGINT, names: BINARY>>"
_REQUESTS_TYPE = pa.list_(pa.struct({"shard": pa.int64(), "names": pa.binary()}))


@dataclass(frozen=True)
class WordVectors:
    """The word vectors of a corpus, materialized in ``table`` with one row per shard."""

    table: DataFrame
    shards: int
    dimensions: int
    block_bytes: int

    @property
    def pooled_size(self) -> int:
        return 2 * self.dimensions + 3

    def pool(
        self, texts: DataFrame, postprocess: Callable, field_ddl: str, waves: int = 8
    ) -> DataFrame:
        """Replace ``text`` with the ``field_ddl`` column: ``postprocess`` of the pooled vectors.

        A pooled vector holds the mean and variance of a text's unit word vectors, where an
        out-of-vocabulary word uses only its spelling class vector. Three features lost by
        averaging are appended: log word count, log distinct word count, and the fraction of words
        that repeat the previous word. A text without words pools to zeros.

        The texts are processed in ``waves`` passes, each scanning the input once, so only one
        pass's blocks and messages are on disk at a time. ``waves`` does not affect the result.
        """
        num_shards = self.shards
        dimensions = self.dimensions
        block_bytes = self.block_bytes
        schema = f"{texts.drop('text').schema.toNullable().toDDL()}, {field_ddl}"
        waves = min(waves, num_shards)
        # Each wave keeps only a fraction of every partition, so coalesce to get full blocks.
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(parallelism, num_shards // (waves * _BLOCKS_PER_TASK))

        def build_requests(batches: Batches) -> Batches:
            for batch in slice_batches(batches, max_size=block_bytes):
                keys, classes, codes, offsets = _encode_words(batch["text"])
                content = _pack((batch.drop_columns("text"), classes, codes, offsets))
                requests = [
                    (shard, _pack_keys(keys[span]))
                    for shard, span in _split_by_shard(keys, num_shards)
                ]
                yield pa.record_batch(
                    {
                        "content": [content],
                        "requests": pa.array([requests], _REQUESTS_TYPE),
                    }
                )

        def lookup_vectors(shard: pa.Table) -> pa.RecordBatch:
            vocab_keys, sums = _sum_by_key(
                shard.filter(shard["block"].is_null()), dimensions
            )
            requests = shard.filter(shard["block"].is_valid())
            responses = []
            for keys in map(_unpack_keys, requests["names"]):
                vectors = np.zeros((len(keys), dimensions), sums.dtype)
                indices = np.searchsorted(vocab_keys, keys)
                in_vocab = indices < np.searchsorted(vocab_keys, keys, "right")
                vectors[in_vocab] = sums[indices[in_vocab]]
                responses.append(_pack_sums(vectors))
            id_columns = {
                name: requests[name].to_numpy() for name in ("block", "shard")
            }
            return pa.record_batch(
                id_columns | {"sums": pa.array(responses, pa.binary())}
            )

        def pool_block(block: pa.Table) -> pa.RecordBatch:
            batch, classes, codes, offsets = _unpack(block["content"].drop_null()[0])
            responses = block.sort_by("shard")["sums"].drop_null()
            shard_vectors = (_to_unit_columns(_unpack_sums(sums)) for sums in responses)
            vectors = np.hstack([np.zeros((dimensions, 0), np.float32), *shard_vectors])
            _add_class_vectors(vectors, classes)
            values = postprocess(_pool(vectors, codes, offsets))
            return batch.append_column(field_ddl.split()[0], pa.array(values))

        def run_wave(wave_id: int) -> DataFrame:
            wave_df = texts.filter(
                pmod(xxhash64("text"), lit(waves)) == wave_id
            ).coalesce(num_tasks)
            encoded_df = map_batches(wave_df, build_requests, _BLOCK_SCHEMA)
            indexed_df = encoded_df.withColumn("block", monotonically_increasing_id())
            with temporary_table(indexed_df) as blocks_df:
                lookup_input_df = blocks_df.select(
                    "block", inline("requests")
                ).unionByName(self.table, True)
                responses_df = map_groups(
                    lookup_input_df, "shard", lookup_vectors, _RESPONSE_SCHEMA
                )
                pool_input_df = responses_df.unionByName(
                    blocks_df.select("block", "content"), True
                )
                return materialize_as_table(
                    map_groups(pool_input_df, "block", pool_block, schema)
                )

        return reduce(lambda acc, df: acc.union(df), map(run_wave, range(waves)))


def learn_word_vectors(
    docs: DataFrame, dimensions: int = 64, seed: int = 0, block_bytes: int = BLOCK_BYTES
) -> WordVectors:
    """Train word vectors on all adjacent word pairs in ``docs``, preserving case and punctuation.

    There is no minimum word frequency. ``block_bytes`` does not affect the result.
    """
    num_shards = (
        1 + (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // block_bytes
    )
    salts = np.random.default_rng(seed).integers(
        2**64, size=_INDEX_ENTRIES, dtype=np.uint64
    )

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_size=block_bytes):
            keys, classes, codes, offsets = _encode_words(batch["text"])
            same_doc = np.diff(offsets_to_row_indices(offsets)) == 0
            left = codes[:-1][same_doc].astype(np.intp)
            right = codes[1:][same_doc].astype(np.intp)
            sums = np.zeros((len(keys), dimensions), np.int32)
            pairs = (
                (left, right),
                (right, left),
                (classes[left], right),
                (classes[right], left),
            )
            for salt in salts:
                hashes = mix64(keys + salt)
                indices = (hashes % dimensions).astype(np.int32)
                signs = 1 - 2 * (hashes >> 63).astype(np.int32)
                for target, context in pairs:
                    np.add.at(
                        sums.ravel(),
                        target * dimensions + indices[context],
                        signs[context],
                    )
            for shard, span in _split_by_shard(keys, num_shards):
                yield _build_sums_row(shard, keys[span], sums[span])

    def merge_partial_sums(shard: pa.Table) -> pa.RecordBatch:
        return _build_sums_row(
            shard["shard"][0].as_py(), *_sum_by_key(shard, dimensions)
        )

    partial_df = map_batches(docs.select("text"), compute_partial_sums, _SUMS_SCHEMA)
    table = materialize_as_table(
        map_groups(partial_df, "shard", merge_partial_sums, _SUMS_SCHEMA)
    )
    return WordVectors(table, num_shards, dimensions, block_bytes)


def _encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the words of ``texts`` as ``(keys, classes, codes, offsets)``.

    ``keys`` is sorted. The words are ``keys[codes]``, split into texts at ``offsets``, and their
    spelling classes are ``keys[classes[codes]]``.
    """
    words = _WORD_SPLITTER(texts)
    data, byte_offsets = flatten_bytes(words.distinct)
    positions = (
        np.arange(1, len(data) + 1) - byte_offsets[offsets_to_row_indices(byte_offsets)]
    )
    word_hashes = np.add.reduceat(
        mix64((positions.astype(np.uint64) << 8) | data), byte_offsets[:-1]
    )
    class_hashes = spelling_hashes(words.distinct).astype(np.uint64)
    keys, codes = np.unique(
        mix64(np.append(word_hashes, class_hashes)), return_inverse=True
    )
    word_codes, class_codes = codes.astype(np.int32).reshape(2, -1)
    classes = np.arange(len(keys), dtype=np.int32)
    classes[word_codes] = class_codes
    return keys, classes, word_codes[words.codes], words.bounds


def _split_by_shard(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted ``keys``, returning the ID and slice of each non-empty shard."""
    shard_ids, starts = np.unique(((keys >> 32) * num_shards) >> 32, return_index=True)
    return zip(shard_ids.tolist(), map(slice, starts, [*starts[1:], None]))


def _sum_by_key(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the partial sums in ``table``, returning the sorted distinct keys and their totals."""
    key_arrays = list(map(_unpack_keys, table["names"]))
    if len(key_arrays) == 1:
        return key_arrays[0], _unpack_sums(table["sums"][0])
    keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *key_arrays]))
    totals = np.zeros((len(keys), dimensions), np.int64)
    for row_keys, sums in zip(key_arrays, table["sums"]):
        totals[np.searchsorted(keys, row_keys)] += _unpack_sums(sums)
    return keys, totals


def _to_unit_columns(sums: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return (sums / np.maximum(norms, 1)).T.astype(np.float32, order="C")


def _add_class_vectors(vectors: np.ndarray, classes: np.ndarray) -> None:
    """Add the spelling class vector to each column vector and L2-normalize it, in place."""
    for component in vectors:
        component += component[classes]
    norms = np.sqrt(sum(component**2 for component in vectors))
    vectors /= np.where(norms > 0, norms, 1)


def _pool(vectors: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of pooled features per text. ``codes`` indexes the columns of ``vectors``."""
    lengths = np.diff(offsets)
    text_ids = offsets_to_row_indices(offsets)
    codes = codes.astype(np.intp)
    non_empty = np.flatnonzero(lengths)
    inv_lengths = 1 / np.maximum(lengths, 1)
    sums, sum_squares = np.zeros((2, len(vectors), len(lengths)), np.float32)
    for dimension, component in enumerate(vectors):
        values = component[codes]
        sums[dimension, non_empty] = np.add.reduceat(values, offsets[non_empty])
        sum_squares[dimension, non_empty] = np.add.reduceat(
            values**2, offsets[non_empty]
        )
    mean = sums * inv_lengths
    variance = sum_squares * inv_lengths - mean**2
    pair_keys = (text_ids << 32) | codes
    adjacent_repeats = np.bincount(
        text_ids[1:][pair_keys[1:] == pair_keys[:-1]], minlength=len(lengths)
    )
    pair_keys.sort()
    duplicates = np.bincount(
        text_ids[1:][pair_keys[1:] == pair_keys[:-1]], minlength=len(lengths)
    )
    count_features = (
        np.log1p(lengths),
        np.log1p(lengths - duplicates),
        adjacent_repeats * inv_lengths,
    )
    return np.column_stack([mean.T, variance.T, *count_features]).astype(np.float32)


def _build_sums_row(shard: int, keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    row = {"shard": shard, "names": _pack_keys(keys), "sums": _pack_sums(sums)}
    return pa.RecordBatch.from_pylist([row])


def _pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted keys, byte-shuffling to group the high-order zero bytes."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    return _compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack_keys(packed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(_decompress(packed.as_py()), np.uint8).reshape(8, -1)
    return np.frombuffer(byte_planes.T.tobytes(), np.uint64).cumsum()


def _pack_sums(sums: np.ndarray) -> bytes:
    """Serialize sparse sums as a non-zero bitmap, int8 values and int64 overflow values.

    Most sums are zero, and nearly all the others fit in one byte.
    """
    is_nonzero = sums != 0
    values = sums.take(np.flatnonzero(is_nonzero))
    is_large = np.abs(values) > 127
    small = np.where(is_large, 0, values).astype(np.int8)
    parts = np.packbits(is_nonzero), small, values[is_large].astype(np.int64)
    return pickle.dumps((sums.shape, [_compress(part.tobytes()) for part in parts]))


def _unpack_sums(packed: pa.Scalar) -> np.ndarray:
    shape, parts = pickle.loads(packed.as_py())
    bitmap, small, large = map(
        np.frombuffer, map(_decompress, parts), (np.uint8, np.int8, np.int64)
    )
    sums = np.zeros(shape, np.int64)
    values = small.astype(np.int64)
    values[small == 0] = large
    sums.put(np.flatnonzero(np.unpackbits(bitmap).view(bool)), values)
    return sums


def _pack(value: Any) -> bytes:
    return _compress(pickle.dumps(value))


def _unpack(packed: pa.Scalar) -> Any:
    return pickle.loads(_decompress(packed.as_py()))


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes) -> pa.Buffer:
    return pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd")
