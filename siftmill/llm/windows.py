"""Executor-side steps for finding duplicate word windows, orchestrated by ``repeats``.

A *chunk* is a few megabytes of consecutive documents. A window is identified by its *position* in
the chunk and a 64-bit *hash* of its words, stored in the ``places`` and ``names`` fields. One
position is skipped between documents, so consecutive positions never cross a document boundary.

Windows are shuffled as *messages*: one row per chunk and hash *bucket*, with delta-encoded
positions. This costs about a third as much as one row per window. A chunk sends each hash only
once, which limits skew: even a phrase found in a third of all documents adds just one entry per
chunk to its bucket. Duplicates resolved within a chunk go in its *local* message, which has a
negative bucket id unique to that chunk and also carries its document list.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from siftmill.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    offsets_to_row_indices,
    mix64,
)
from siftmill.llm.vocabulary import WordSplitter

MESSAGE_SCHEMA = (
    "bucket BIGINT, chunk BIGINT, gaps ARRAY<INT>, names ARRAY<BIGINT>, origins BINARY"
)
SPANS_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>"
)

# An origin is a location in the corpus. Sorting by these fields in order puts the earliest first.
_ORIGIN_DTYPE = np.dtype(
    [("lacks_id", "?"), ("doc_id", "<i8"), ("text_hash", "<i8"), ("start", "<i4")]
)


@dataclass(frozen=True)
class Chunk:
    """A chunk's ``documents`` with their start positions, and its windows sorted by position."""

    number: int
    documents: np.ndarray
    places: np.ndarray
    names: np.ndarray

    @classmethod
    def of_words(cls, chunk_id: int, batch: pa.RecordBatch) -> "Chunk":
        """Build a chunk of one-word windows from rows sorted by origin, dropping duplicate rows."""
        documents = np.zeros(len(batch), _ORIGIN_DTYPE)
        documents["lacks_id"] = batch["doc_id"].is_null()
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["text_hash"] = batch["text_hash"]
        is_first = _run_start_mask(documents)
        documents = documents[is_first]
        words = WordSplitter()(batch["text"].filter(is_first))
        documents["start"] = words.bounds[:-1] + np.arange(len(documents))
        word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        positions = np.arange(len(words.codes)) + offsets_to_row_indices(words.bounds)
        return cls(chunk_id, documents, positions, hashes[words.codes])

    @classmethod
    def of_messages(cls, messages: pa.Table) -> "Chunk":
        """Rebuild a chunk from its local message and the windows returned by the hash buckets."""
        local_message = messages.filter(pc.less(messages["bucket"], 0))
        positions, hashes, _ = _decode_messages(messages)
        positions, first_indices = np.unique(positions, return_index=True)
        return cls(
            local_message["chunk"][0].as_py(),
            _decode_origins(local_message),
            positions,
            hashes[first_indices],
        )

    def extended(self, step: int) -> "Chunk":
        """Extend windows by ``step`` words, keeping those whose sub-windows are all present.

        ``step`` must not exceed the current window length, so that the first and last sub-windows
        together cover the extended window.
        """
        starts = np.flatnonzero(self.places[step:] - self.places[:-step] == step)
        hashes = mix64(mix64(self.names[starts]) + self.names[step:][starts])
        return Chunk(self.number, self.documents, self.places[starts], hashes)

    def messages(self, num_buckets: int, is_final: bool) -> pa.RecordBatch:
        """Build messages that send each hash's first window to its bucket.

        Duplicates within the chunk go in the local message. At the final window length only
        occurrences after the first count as duplicates, so bucket messages also include origins.
        """
        order = np.argsort(self.names, kind="stable")
        is_first = _run_start_mask(self.names[order])
        is_local_duplicate = (
            ~is_first if is_final else ~(is_first & np.roll(is_first, -1))
        )
        local_duplicates = np.sort(order[is_local_duplicate])
        candidates = np.sort(order[is_first])

        bucket_ids = (self.names[candidates] % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        bucket_order = np.argsort(bucket_ids, kind="stable")
        candidates = candidates[bucket_order]
        bucket_ids = bucket_ids[bucket_order]
        starts = np.flatnonzero(_run_start_mask(bucket_ids))
        sizes = np.diff(starts, append=len(candidates))

        origins = self._origins_of(
            self.places[candidates if is_final else candidates[:0]]
        )
        window_indices = np.append(local_duplicates, candidates)
        return _encode_messages(
            np.append(-1 - self.number, bucket_ids[starts].astype(np.int64)),
            np.full(len(starts) + 1, self.number),
            self.places[window_indices],
            self.names[window_indices],
            sizes_to_offsets(np.append(len(local_duplicates), sizes)),
            to_binary_array(
                np.append(self.documents, origins).view(np.uint8),
                sizes_to_offsets(np.append(len(self.documents), sizes * is_final))
                * _ORIGIN_DTYPE.itemsize,
            ),
        )

    def spans(self, length: int) -> pa.RecordBatch:
        """Merge overlapping or adjacent ``length``-word windows into word spans.

        Returns one row for each document that has any windows.
        """
        run_starts = np.flatnonzero(np.diff(self.places, prepend=-length - 1) > length)
        sizes = (
            self.places[np.roll(run_starts, -1) - 1] - self.places[run_starts] + length
        )
        origins = self._origins_of(self.places[run_starts])
        starts = origins["start"].copy()
        spans = pa.StructArray.from_arrays(
            [starts, (starts + sizes).astype(np.int32)], ["start", "end"]
        )
        doc_offsets = np.flatnonzero(_run_start_mask(self.places[run_starts] - starts))
        return pa.record_batch(
            {
                "doc_id": pa.array(
                    origins["doc_id"][doc_offsets],
                    mask=origins["lacks_id"][doc_offsets],
                ),
                "text_hash": origins["text_hash"][doc_offsets],
                "spans": to_list_array(spans, np.append(doc_offsets, len(spans))),
            }
        )

    def _origins_of(self, positions: np.ndarray) -> np.ndarray:
        origins = self.documents[
            np.searchsorted(self.documents["start"], positions, "right") - 1
        ]
        origins["start"] = positions - origins["start"]
        return origins


def find_cross_chunk_duplicates(messages: pa.Table, is_final: bool) -> pa.RecordBatch:
    """Filter a bucket's messages to the windows whose hash also occurs in another chunk.

    At the final window length, the earliest occurrence of each hash is dropped as well.
    """
    if messages["bucket"][0].as_py() < 0:
        return messages.combine_chunks().to_batches()[0]
    positions, hashes, offsets = _decode_messages(messages)
    is_duplicate = np.empty(len(hashes), bool)
    if is_final:
        origins = _decode_origins(messages)
        order = np.lexsort(
            [*(origins[field] for field in reversed(_ORIGIN_DTYPE.names)), hashes]
        )
        is_first = _run_start_mask(hashes[order])
        is_duplicate[order] = (
            origins[order] != origins[order[is_first][np.cumsum(is_first) - 1]]
        )
    else:
        order = np.argsort(hashes)
        is_first = _run_start_mask(hashes[order])
        is_duplicate[order] = ~(is_first & np.roll(is_first, -1))
    replies = _encode_messages(
        messages["bucket"].to_numpy(),
        messages["chunk"].to_numpy(),
        positions[is_duplicate],
        hashes[is_duplicate],
        sizes_to_offsets(is_duplicate)[offsets],
        pa.nulls(len(messages), pa.binary()),
    )
    return replies.filter(pc.greater(pc.list_value_length(replies["gaps"]), 0))


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _encode_messages(
    bucket_ids: np.ndarray,
    chunk_ids: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    origins: pa.Array,
) -> pa.RecordBatch:
    deltas = np.diff(positions, prepend=0)
    starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[starts] = positions[starts]
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "chunk": chunk_ids,
            "gaps": to_list_array(deltas.astype(np.int32), offsets),
            "names": to_list_array(hashes.view(np.int64), offsets),
            "origins": origins,
        }
    )


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    deltas, offsets = flatten_lists(messages["gaps"])
    prefix_sums = sizes_to_offsets(deltas)
    positions = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return positions, flatten_lists(messages["names"])[0].view(np.uint64), offsets


def _decode_origins(messages: pa.Table) -> np.ndarray:
    return flatten_bytes(messages["origins"].combine_chunks())[0].view(_ORIGIN_DTYPE)
