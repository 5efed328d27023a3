"""Read and write a corpus as a single stream of token ids in Simple-8b encoded files.

The stream contains the documents in ascending ``doc_id`` order, each followed by an end-of-document
token. It is split into *parts*, one per file, and each part into *segments* of whole documents. The
files are Parquet with one row per segment, so Spark commits them atomically on any file system:

``part``, ``offset``, ``size``
    The segment's part number, its token offset within that part, and its token count.
``doc_ids``, ``lengths``
    The id and token count of each document in the segment.
``words``, ``word_offsets``
    Little-endian 64-bit words, and the offset of each block's first word.
``escapes``, ``escape_bytes``, ``escape_offsets``
    Escaped ids as little-endian integers, their byte width, and each block's starting offset.

Null text is treated as empty and produces only the end-of-document token. Null document ids sort
last, ties on id are broken by text hash, and duplicate rows are all written. Other columns are
dropped. Empty input produces files with no segments.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from siftmill.llm import simple8b
from siftmill.llm.batches import to_binary_array, sizes_to_offsets, slice_batches
from siftmill.llm.columns import DOC_KEY_COLUMNS, wrap_with_doc_key
from siftmill.llm.offsets import compute_partition_offsets
from siftmill.llm.tokenizer import TextEncoder, WordTokenizer
from siftmill.operators.joins import lookup_join
from siftmill.workers import Batches, map_batches

SEGMENT_SCHEMA = (
    "part INT, offset BIGINT, size BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>,"
    " words BINARY, word_offsets ARRAY<BIGINT>,"
    " escapes BINARY, escape_bytes BIGINT, escape_offsets ARRAY<BIGINT>"
)

# Segments are large, already bit-packed rows, so skip compression and check the page size after
# every row. Keep row groups small because a reader holds a whole one in memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    path: str,
    end_id: int = 0,
    segment_bytes: int = 2**21,
) -> None:
    """Tokenize ``docs`` and write the token stream to a new directory at ``path``.

    ``segment_bytes`` is the target amount of input text per segment.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer))
    id_type = np.promote_types(tokenizer.id_type, np.min_scalar_type(end_id))

    def encode_segments(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in slice_batches(batches, max_size=segment_bytes):
            ids, doc_offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids.astype(id_type, copy=False), doc_offsets[1:], end_id)
            packed = simple8b.encode(ids)
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "offset": [offset],
                    "size": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(doc_offsets) + 1],
                    "words": [packed.words.tobytes()],
                    "word_offsets": [packed.word_offsets],
                    "escapes": [packed.escapes.tobytes()],
                    "escape_bytes": [id_type.itemsize],
                    "escape_offsets": [packed.escape_offsets],
                }
            )
            offset += len(ids)

    # Use the input partition id as the last sort key so identical rows can spread across parts.
    sort_keys = asc_nulls_last("doc_id"), "text_hash", "origin"
    texts = wrap_with_doc_key(docs).select(
        *DOC_KEY_COLUMNS, "row.text", spark_partition_id().alias("origin")
    )
    sorted_docs = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    map_batches(sorted_docs, encode_segments, SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, start_offset: int = 0, end_offset: int = 2**63 - 1
) -> DataFrame:
    """Read the documents that start within ``[start_offset, end_offset)`` of the token stream.

    Reads all documents by default. Each row has ``doc_id``, ``start``, ``n_tokens`` and ``ids``,
    the bytes of a little-endian uint32 array. Only blocks containing these documents are decoded.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    segment_start = col("run_start") + col("offset")
    matching_segments = (
        lookup_join(
            segments,
            compute_partition_offsets(segments, "part", "size"),
            ["part"],
            "inner",
        )
        .filter(
            (segment_start < end_offset) & (segment_start + col("size") > start_offset)
        )
        .withColumn("start", segment_start)
    )

    def decode_segments(batches: Batches) -> Batches:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _decode_segment(segment, start_offset, end_offset)

    return map_batches(
        matching_segments,
        decode_segments,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def _decode_segment(
    segment: pa.StructScalar, start_offset: int, end_offset: int
) -> pa.RecordBatch:
    packed = simple8b.PackedIds(
        np.frombuffer(segment["words"].as_py(), "<u8"),
        np.frombuffer(segment["escapes"].as_py(), f"<u{segment['escape_bytes']}"),
        segment["word_offsets"].values.to_numpy(),
        segment["escape_offsets"].values.to_numpy(),
    )
    segment_start = segment["start"].as_py()
    doc_offsets = sizes_to_offsets(segment["lengths"].values.to_numpy())
    start_doc, end_doc = np.searchsorted(
        segment_start + doc_offsets[:-1], [start_offset, end_offset]
    )
    doc_offsets = doc_offsets[start_doc : end_doc + 1]
    ids = packed.decode(doc_offsets[0], doc_offsets[-1])
    return pa.record_batch(
        {
            "doc_id": segment["doc_ids"].values[start_doc:end_doc],
            "start": segment_start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": to_binary_array(ids, (doc_offsets - doc_offsets[0]) * ids.itemsize),
        }
    )
