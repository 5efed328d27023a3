"""Passage-level deduplication using prefix doubling, keeping the first occurrence in the corpus.

A window can only repeat if all of its sub-windows do. The first level counts every short window.
Each later level combines only the repeated ones into windows of twice the length, until no
candidates remain or the target length is reached. Longer repeats appear as consecutive windows of
that length. Window hashes are derived from the previous level's hashes, as in the
Karp-Miller-Rosenberg algorithm, so only the first level reads the text.

Windows are compared by 64-bit hash. With n candidates at the final level, the collision
probability per window is about n / 2**64.

Occurrences are ordered by ``doc_id``, then by start position within the document. Null ids sort
last, and rows that share an id are ordered by text hash. Duplicate rows count as one document, and
each gets the same result. Null and empty texts have no words. Empty input produces no rows.
"""

from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    asc_nulls_last,
    coalesce,
    concat_ws,
    flatten,
    lit,
    octet_length,
    size,
    struct,
    zip_with,
)

from siftmill.functions.base import evaluate_once
from siftmill.llm.batches import map_groups, slice_batches
from siftmill.llm.columns import DOC_KEY_COLUMNS, wrap_with_doc_key, let, extract_words
from siftmill.llm.windows import (
    MESSAGE_SCHEMA,
    SPANS_SCHEMA,
    Chunk,
    find_cross_chunk_duplicates,
)
from siftmill.operators.joins import lookup_join
from siftmill.sources.tables import empty_table
from siftmill.workers import Batches, map_batches
from siftmill.workspace import materialize_as_table, observe_metrics

# Much shorter windows nearly always repeat, so counting them would prune few candidates.
_MAX_FIRST_LEVEL_LENGTH = 7

_BUCKET_TEXT_BYTES = 2**23


def level_lengths(window_size: int) -> list[int]:
    """Return the window length at each level, e.g. 5, 10 and 20 for a ``window_size`` of 20."""
    if window_size < 1:
        raise ValueError(f"a window has at least one word, not {window_size}")
    return _halving_sequence(window_size, _MAX_FIRST_LEVEL_LENGTH)


def find_repeated_spans(
    docs: DataFrame, window_size: int = 20, chunk_bytes: int = 2**22
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` for each document with a duplicate window.

    The spans (``start`` and exclusive ``end``, as word offsets) cover every window of
    ``window_size`` words that also occurs earlier. Tasks process ``chunk_bytes`` of text at a time.
    """
    lengths = level_lengths(window_size)
    n_buckets = _bucket_count(docs)
    messages = _build_first_level(docs, lengths, n_buckets, chunk_bytes)
    for length, next_length in pairwise(lengths):
        candidates, observation = observe_metrics(
            _filter_repeated_windows(messages, False), windows=F.sum(size("gaps"))
        )
        repeated = materialize_as_table(candidates)
        if not observation.get["windows"]:
            return empty_table(docs.sparkSession, SPANS_SCHEMA)
        messages = _build_next_level(
            repeated,
            next_length - length,
            n_buckets,
            is_final=next_length == window_size,
        )
    duplicates = _filter_repeated_windows(messages, is_final=True)
    spans = map_groups(
        duplicates,
        "chunk",
        lambda rows: Chunk.of_messages(rows).spans(window_size),
        SPANS_SCHEMA,
    )
    return materialize_as_table(spans.dropDuplicates(DOC_KEY_COLUMNS))


def remove_repeats(
    docs: DataFrame, window_size: int = 20, chunk_bytes: int = 2**22
) -> DataFrame:
    """Remove passages that occur earlier in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and ``text`` for each row.
    ``text`` holds the remaining words, joined by single spaces. Other input columns are dropped.
    """
    spans = coalesce("spans", array())

    def remove_spans(words: Column) -> Column:
        retained_segments = zip_with(
            array_prepend(spans.end, 0),
            array_append(spans.start, size(words)),
            lambda start, end: F.slice(words, start + 1, end - start),
        )
        n_removed = aggregate(
            spans, lit(0), lambda acc, span: acc + span.end - span.start
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            n_removed.cast("bigint").alias("n_removed"),
            spans.alias("spans"),
            concat_ws(" ", flatten(retained_segments)).alias("text"),
        )

    texts = wrap_with_doc_key(docs).select(*DOC_KEY_COLUMNS, "row.text")
    texts_with_spans = lookup_join(
        texts,
        find_repeated_spans(docs, window_size, chunk_bytes),
        DOC_KEY_COLUMNS,
        null_safe=True,
    )
    result = evaluate_once(let(extract_words("text"), remove_spans)).alias("result")
    return texts_with_spans.select("doc_id", result).select("doc_id", "result.*")


def _halving_sequence(length: int, max_first_length: int) -> list[int]:
    return (
        [length]
        if length <= max_first_length
        else [*_halving_sequence(-(-length // 2), max_first_length), length]
    )


def _bucket_count(docs: DataFrame) -> int:
    """Choose a bucket count so that each bucket fits in memory and each partition gets several."""
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(4 * n_partitions, text_bytes // _BUCKET_TEXT_BYTES)


def _build_first_level(
    docs: DataFrame, lengths: list[int], n_buckets: int, chunk_bytes: int
) -> DataFrame:
    def hash_windows(batches: Batches) -> Batches:
        first_chunk_id = TaskContext.get().partitionId() << 32
        for chunk_id, batch in enumerate(
            slice_batches(batches, max_size=chunk_bytes), first_chunk_id
        ):
            chunk = Chunk.of_words(chunk_id, batch)
            for length, next_length in pairwise(_halving_sequence(lengths[0], 1)):
                chunk = chunk.extended(next_length - length)
            yield chunk.messages(n_buckets, is_final=len(lengths) == 1)

    # Sorting also keeps chunk boundaries deterministic on task retry, regardless of input order.
    texts = wrap_with_doc_key(docs).select(*DOC_KEY_COLUMNS, "row.text")
    sorted_texts = texts.sortWithinPartitions(asc_nulls_last("doc_id"), "text_hash")
    return map_batches(sorted_texts, hash_windows, MESSAGE_SCHEMA)


def _build_next_level(
    repeated: DataFrame, step: int, n_buckets: int, is_final: bool
) -> DataFrame:
    def extend_windows(messages: pa.Table) -> pa.RecordBatch:
        return Chunk.of_messages(messages).extended(step).messages(n_buckets, is_final)

    return map_groups(repeated, "chunk", extend_windows, MESSAGE_SCHEMA)


def _filter_repeated_windows(messages: DataFrame, is_final: bool) -> DataFrame:
    return map_groups(
        messages,
        "bucket",
        lambda bucket: find_cross_chunk_duplicates(bucket, is_final),
        MESSAGE_SCHEMA,
    )
