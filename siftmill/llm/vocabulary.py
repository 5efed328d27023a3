"""Integer encoding of words: batch text splitting, corpus word counts and a fixed-size alphabet."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length

from siftmill.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    flatten_bytes,
    mix64,
    slice_batches,
)
from siftmill.workers import Batches, map_batches
from siftmill.workspace import materialize_as_table

# End-of-text marker. Words are never empty, so it cannot collide with a real word.
END_TOKEN = ""

# Longer words are never broadcast, so limiting the word count also bounds the size in bytes.
MAX_BROADCAST_WORD_BYTES = 32


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words (``distinct[codes]``), with per-text offsets in ``bounds``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class WordSplitter:
    """Splits texts on ASCII whitespace, optionally lowercasing A-Z and appending ``END_TOKEN``."""

    fold_case: bool = False
    mark_end: bool = False

    def __call__(self, texts: pa.Array) -> EncodedWords:
        texts = texts.fill_null("")
        pieces = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if self.fold_case else texts
        )
        is_word = pc.not_equal(pieces.values, "")
        encoded = pieces.values.filter(is_word).dictionary_encode()
        dictionary = encoded.dictionary.cast(pa.string())
        codes = encoded.indices.to_numpy()
        offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            pieces.offsets.to_numpy()
        ]
        if not self.mark_end:
            return EncodedWords(dictionary, codes, offsets)
        return EncodedWords(
            pa.concat_arrays([dictionary, pa.array([END_TOKEN])]),
            np.insert(codes, offsets[1:], len(dictionary)),
            offsets + np.arange(len(offsets)),
        )


def spelling_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and last byte to capture script, case and punctuation."""
    data, offsets = flatten_bytes(words)
    padded = np.append(data, np.zeros(2, np.uint8))
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    signatures = np.zeros(len(words), np.uint64)
    for positions, has_byte in (
        (starts, sizes > 0),
        (starts + 1, sizes > 1),
        (offsets[1:] - 1, sizes > 0),
    ):
        signatures = (signatures << 8) | (padded[positions] * has_byte)
    return (mix64(signatures) >> 49).astype(np.int32)


def count_words(docs: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Return a materialized table of each distinct ``word`` and its ``count``."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_size=4 * SLICE_BYTES):
            words = splitter(batch["text"])
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch({"word": words.distinct, "count": counts})

    partial_counts = map_batches(
        docs.select("text"), count_per_batch, "word STRING, count BIGINT"
    )
    return materialize_as_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def select_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short words for broadcasting.

    Words that occur only once are excluded. The frequency cutoff is computed from a histogram of
    counts to avoid sorting the words themselves.
    """
    candidates = counts.filter(
        (col("count") > 1) & (octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    )
    histogram = candidates.groupBy("count").agg(count("*").alias("words"))
    cumulative = histogram.withColumn(
        "words", F.sum("words").over(Window.orderBy(desc("count")))
    )
    cutoff = cumulative.filter(col("words") > limit).agg(F.max("count")).first()[0]
    return candidates.filter(col("count") > (cutoff or 0))


@dataclass(frozen=True)
class Alphabet:
    """Maps words to integer symbols.

    Each entry in ``words`` has its own symbol. Out-of-vocabulary words are assigned to one of
    ``classes`` buckets by spelling hash.
    """

    words: pa.Array
    classes: int

    @classmethod
    def of(cls, counts: DataFrame, max_words: int, num_classes: int) -> "Alphabet":
        """Build an alphabet with ``END_TOKEN`` as symbol 0, followed by the most frequent words."""
        frequent = select_frequent_words(
            counts.filter(col("word") != END_TOKEN), max_words - 1
        )
        return cls(
            pa.array([END_TOKEN, *sorted(row.word for row in frequent.collect())]),
            num_classes,
        )

    def __len__(self) -> int:
        return len(self.words) + self.classes

    def symbols(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        return np.where(
            indices >= 0,
            indices,
            len(self.words) + spelling_hashes(words) % self.classes,
        )
