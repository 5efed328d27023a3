"""BPE encoding and decoding using joins against word and token lookup tables.

A corpus has far fewer distinct words than total words, so Spark splits the texts, the tokenizer
encodes each distinct word once, and the ids are joined back by position. Frequent words (the hot
keys) are broadcast. Only occurrences of the remaining words go through a shuffle join.

Each row is encoded from its full text, so null or duplicate ids and duplicate rows are preserved.
Null text is treated as empty and produces no ids. When decoding, null arrays and null or unknown
ids produce no text, and invalid UTF-8 is replaced with U+FFFD. Other columns are dropped. Empty
input produces no rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from siftmill.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    slice_batches,
)
from siftmill.llm.columns import DOC_KEY_COLUMNS, wrap_with_doc_key, extract_matches
from siftmill.llm.tokenizer import WORD_PATTERN, WordTokenizer
from siftmill.llm.vocabulary import select_frequent_words
from siftmill.operators.joins import equi_join
from siftmill.workers import Batches, map_batches
from siftmill.workspace import materialize_as_table

# Words or ids per joined row. Transferring a row to Python costs far more than a lookup.
_KEYS_PER_ROW = 8

_REGROUP_BATCH_ROWS = 2**15
_ENCODE_BATCH_BYTES = 2**18


def build_word_table(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Materialize a table of each distinct ``word``, its ``count``, and its ``ids`` as bytes."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "word", _ENCODE_BATCH_BYTES):
            yield batch.append_column(
                "ids", broadcast_tokenizer.value.encode_words(batch["word"])
            )

    counts = (
        docs.select(explode(extract_matches("text", WORD_PATTERN)).alias("word"))
        .groupBy("word")
        .count()
    )
    encoded = map_batches(
        counts, encode_batches, "word STRING, count BIGINT, ids BINARY"
    )
    return materialize_as_table(encoded)


def build_piece_table(spark: SparkSession, tokenizer: WordTokenizer) -> DataFrame:
    """Build a lookup table from each token ``id`` to its bytes (``piece``)."""
    pieces = {"id": list(tokenizer.pieces), "piece": list(tokenizer.pieces.values())}
    return spark.createDataFrame(pa.table(pieces), "id INT, piece BINARY")


def encode(
    docs: DataFrame, tokenizer: WordTokenizer, shared_words: int = 2**19
) -> DataFrame:
    """Encode each row as ``doc_id`` and ``ids``, broadcasting up to ``shared_words`` short words."""
    word_table = build_word_table(docs, tokenizer)
    frequent_words = select_frequent_words(word_table, shared_words)
    texts = wrap_with_doc_key(docs).select(*DOC_KEY_COLUMNS, "row.text")
    sentinel = tokenizer.unused_id
    sentinel_col = lit(sentinel.tobytes())

    rare_ids_df = materialize_as_table(
        _encode_rare_words(texts, word_table, frequent_words, sentinel_col)
    )
    with_rare_ids = equi_join(
        texts, rare_ids_df, DOC_KEY_COLUMNS, "left", null_safe=True
    )
    doc_words = with_rare_ids.select(
        "doc_id", "rare_ids", extract_matches("text", WORD_PATTERN).alias("keys")
    )
    joined, lookups = _join_array_elements(
        doc_words, frequent_words.select("word", "ids")
    )
    id_columns = [
        coalesce(ids, when(word.isNotNull(), sentinel_col), lit(b""))
        for word, ids in lookups
    ]
    chunks = joined.select(
        "doc_id",
        "position",
        concat(*id_columns).alias("ids"),
        when(col("position") == 0, col("rare_ids")).alias("rare_ids"),
    )

    def assemble(batch: pa.RecordBatch, doc_offsets: np.ndarray) -> dict[str, pa.Array]:
        data, row_offsets = flatten_bytes(batch["ids"])
        ids = data.view(sentinel.dtype)
        id_offsets = row_offsets[doc_offsets] // sentinel.itemsize
        rare_ids = flatten_bytes(batch["rare_ids"])[0].view(sentinel.dtype)
        return {
            "ids": to_list_array(*_insert_rare_ids(ids, id_offsets, rare_ids, sentinel))
        }

    return _assemble_documents(chunks, assemble, "ids ARRAY<INT>")


def decode(encoded: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row.

    Each distinct id in a document is joined to its piece once. No shuffle is required.
    """
    ids = coalesce(col("ids").cast("array<int>"), array())
    with_keys = encoded.select(
        "doc_id", ids.alias("ids"), array_distinct(ids).alias("keys")
    )
    joined, lookups = _join_array_elements(
        with_keys, build_piece_table(encoded.sparkSession, tokenizer)
    )
    chunks = joined.select(
        "doc_id",
        "position",
        "keys",
        F.slice(array(*[piece for _, piece in lookups]), 1, size("keys")).alias(
            "pieces"
        ),
        when(col("position") == 0, col("ids")).otherwise(array()).alias("ids"),
    )

    def assemble(batch: pa.RecordBatch, doc_offsets: np.ndarray) -> dict[str, pa.Array]:
        ids = batch["ids"].values
        id_offsets = batch["ids"].offsets.to_numpy()[doc_offsets]
        pieces = (
            batch["pieces"].flatten().take(pc.index_in(ids, batch["keys"].flatten()))
        )
        data, piece_offsets = flatten_bytes(pieces)
        raw_texts = to_binary_array(data, piece_offsets[id_offsets]).to_pylist()
        texts = [text.decode(errors="replace") for text in raw_texts]
        return {"ids": to_list_array(ids, id_offsets), "text": pa.array(texts)}

    return _assemble_documents(chunks, assemble, "ids ARRAY<INT>, text STRING")


def _encode_rare_words(
    texts: DataFrame, word_table: DataFrame, frequent_words: DataFrame, sentinel: Column
) -> DataFrame:
    """Collect each document's rare-word ids, terminating each word with ``sentinel``."""
    sorted_words = sort_array(collect_set(struct("position", "ids")))
    terminated_hex = transform(
        sorted_words, lambda word: F.hex(concat(word.ids, sentinel))
    )
    return (
        texts.select(
            *DOC_KEY_COLUMNS,
            posexplode(extract_matches("text", WORD_PATTERN)).alias("position", "word"),
        )
        .join(broadcast(frequent_words.select("word")), "word", "anti")
        .join(word_table, "word")
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(unhex(concat_ws("", terminated_hex)).alias("rare_ids"))
    )


def _join_array_elements(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    """Left-join each element of the ``keys`` array to a key-value table small enough to broadcast.

    Each row is exploded into one or more chunks of ``keys``, indexed by ``position``. Returns the
    joined rows and a (key, value) column pair for each slot in a chunk.
    """
    starts = sequence(lit(1), greatest(size("keys"), lit(1)), lit(_KEYS_PER_ROW))
    chunks = transform(starts, lambda start: F.slice("keys", start, _KEYS_PER_ROW))
    joined = df.withColumn("keys", chunks).select(
        *df.drop("keys").columns, posexplode_outer("keys").alias("position", "keys")
    )
    for slot in range(_KEYS_PER_ROW):
        slot_lookup = broadcast(lookup_df.toDF(f"key_{slot}", f"value_{slot}"))
        joined = joined.join(
            slot_lookup, get("keys", slot) == col(f"key_{slot}"), "left"
        )
    return joined, [
        (get("keys", slot), col(f"value_{slot}")) for slot in range(_KEYS_PER_ROW)
    ]


def _insert_rare_ids(
    ids: np.ndarray, offsets: np.ndarray, rare_ids: np.ndarray, sentinel: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each sentinel in ``ids`` with the next rare word's ids, and adjust the offsets."""
    sentinel_indices = np.flatnonzero(ids == sentinel)
    is_end = rare_ids == sentinel
    insert_indices = sentinel_indices[np.cumsum(is_end)[~is_end]]
    merged_ids = np.insert(ids, insert_indices, rare_ids[~is_end])
    new_offsets = (
        offsets
        + insert_indices.searchsorted(offsets)
        - sentinel_indices.searchsorted(offsets)
    )
    return merged_ids[merged_ids != sentinel].astype(np.int32), new_offsets


def _assemble_documents(
    chunks: DataFrame,
    assemble: Callable[[pa.RecordBatch, np.ndarray], dict],
    fields_ddl: str,
) -> DataFrame:
    """Combine each document's chunks into one row of ``doc_id`` and the ``assemble`` output."""

    def assemble_batches(batches: Batches) -> Batches:
        for batch, doc_offsets in _rebatch_by_document(batches):
            doc_ids = batch["doc_id"].take(doc_offsets[:-1]).cast(pa.int64())
            yield pa.record_batch({"doc_id": doc_ids, **assemble(batch, doc_offsets)})

    return map_batches(chunks, assemble_batches, f"doc_id BIGINT, {fields_ddl}")


def _rebatch_by_document(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of exploded rows aligned to document boundaries, with the document offsets.

    A broadcast join keeps a document's rows contiguous and ordered, so they can be reassembled
    in a streaming pass. A groupBy would sort and shuffle every word in the corpus.
    """
    buffered: list[pa.RecordBatch] = []
    row_count = 0
    for batch in batches:
        row_count += len(batch)
        if row_count >= _REGROUP_BATCH_ROWS and len(
            starts := np.flatnonzero(_get_positions(batch) == 0)
        ):
            if buffered or starts[-1]:
                yield _concat_document_batches([*buffered, batch[: starts[-1]]])
            batch = batch[starts[-1] :]
            buffered, row_count = [], len(batch)
        buffered.append(batch)
    if row_count:
        yield _concat_document_batches(buffered)


def _get_positions(batch: pa.RecordBatch) -> np.ndarray:
    return batch["position"].to_numpy()


def _concat_document_batches(
    batches: list[pa.RecordBatch],
) -> tuple[pa.RecordBatch, np.ndarray]:
    combined = pa.concat_batches(batches)
    positions = _get_positions(combined)
    if np.any((np.diff(positions, prepend=-1) != 1) & (positions != 0)):
        raise RuntimeError("a document's rows arrived out of order")
    return combined, np.append(np.flatnonzero(positions == 0), len(combined))
