"""Score texts with a neural language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per text. A softmax over millions of words
is too expensive, so a token's probability is split into two factors::

    P(word | previous two tokens) = P(symbol | previous two symbols) * P(word | symbol)

Each frequent word has its own symbol, and other words share one per spelling class. The first
factor is a log-bilinear model. The second uses exact counts of all training words, with additive
smoothing of 0.5 for each word and for one unseen word per class. Both distributions sum to 1.

Null text is treated as empty and has only the end token. Each row is scored from its full text, so
null or duplicate ids are preserved. Training rows are not deduplicated. With no training rows,
all symbols are equally likely. Empty input produces no rows.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from siftmill.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    slice_batches,
    sum_over_partitions,
)
from siftmill.llm.log_bilinear import LogBilinear
from siftmill.llm.vocabulary import (
    Alphabet,
    WordSplitter,
    EncodedWords,
    count_words,
    select_frequent_words,
)
from siftmill.workers import Batches, map_batches
from siftmill.workspace import materialize_as_table

_TOKEN_SPLITTER = WordSplitter(fold_case=True, mark_end=True)
_SMOOTHING = 0.5

# Each round trains on one range of hash buckets. Early rounds are short, so that the tasks
# synchronise their weights before training independently for long.
_ROUND_BOUNDS = 0, 2, 8, 32


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with word ``counts``, token totals and smoothed per-symbol ``masses``."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    masses: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    words: int = 1024,
    classes: int = 1024,
    dimensions: int = 24,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on every token in ``docs``, using at most ``words + classes`` symbols.

    In each round, every task trains a copy of the network on its partition, and the copies are
    averaged, weighted by token count. The weights therefore depend on partitioning; counts do not.
    """
    counts = count_words(docs, _TOKEN_SPLITTER)
    alphabet = Alphabet.of(counts, words, classes)
    token_counts, distinct_counts = _count_by_symbol(counts, alphabet)
    is_class = np.arange(len(alphabet)) >= len(alphabet.words)
    masses = token_counts + _SMOOTHING * np.where(is_class, distinct_counts + 1, 1)

    network = LogBilinear.untrained(masses / masses.sum(), dimensions, seed)
    bucket = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_ROUND_BOUNDS[-1]))
    for low, high in pairwise(_ROUND_BOUNDS):
        round_docs = docs.filter(bucket.between(low, high - 1))
        network = _train_round(round_docs, alphabet, network, seed + low)
    return LanguageModel(
        counts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        alphabet,
        masses,
        network,
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, shared_words: int = 2**18
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and scores for each row.

    ``score`` is the model's log10 probability of the text, and ``perplexity`` is per token.
    ``base_score`` is the smoothed unigram log10 probability. Other input columns are dropped.
    Counts for up to ``shared_words`` frequent words are broadcast, and the rest are joined.
    """
    scored = _score_with_broadcast(docs, model, shared_words)
    partial_scores = materialize_as_table(
        scored.withColumn("row", monotonically_increasing_id())
    )
    rare_word_stats = (
        partial_scores.select("row", explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / _SMOOTHING)).alias("rare_gain"),
        )
    )
    log_counts = col("log_counts") + _null_to_zero("rare_gain")
    log_total = float(np.log10(model.tokens + _SMOOTHING * (model.distinct_tokens + 1)))
    score = log_counts + col("log_shares")
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_shared") + _null_to_zero("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _null_to_zero(col_name: str) -> Column:
    return coalesce(col_name, lit(0))


def _count_by_symbol(counts: DataFrame, alphabet: Alphabet) -> np.ndarray:
    """Return a two-row array of token counts and distinct word counts per symbol."""

    def count_partition(batches: Batches) -> np.ndarray:
        totals = np.zeros((2, len(alphabet)))
        for batch in batches:
            symbols = alphabet.symbols(batch["word"])
            totals[0] += np.bincount(symbols, batch["count"].to_numpy(), len(alphabet))
            totals[1] += np.bincount(symbols, minlength=len(alphabet))
        return totals

    return sum_over_partitions(counts, count_partition, 2 * len(alphabet)).reshape(
        2, -1
    )


def _build_examples(
    words: EncodedWords, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's two-symbol context and target. Texts are left-padded with end symbols."""
    targets = alphabet.symbols(words.distinct)[words.codes].astype(np.intp)
    contexts = np.stack([np.roll(targets, 2), np.roll(targets, 1)], axis=1)
    contexts[words.bounds[:-1], 0] = 0
    return contexts, targets


def _train_round(
    docs: DataFrame, alphabet: Alphabet, initial: LogBilinear, seed: int
) -> LogBilinear:
    def train_partition(batches: Batches) -> np.ndarray:
        network = LogBilinear(initial.prior, initial.dimensions, initial.state)
        n_seen = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in slice_batches(batches):
            contexts, targets = _build_examples(
                _TOKEN_SPLITTER(batch["text"]), alphabet
            )
            network.learn(contexts, targets, n_seen, rng)
            n_seen += len(targets)
        return np.append(network.state, 1.0) * n_seen

    totals = sum_over_partitions(
        docs.select("text"), train_partition, len(initial.state) + 1
    )
    state_sum, n_tokens = totals[:-1], totals[-1]
    return (
        LogBilinear(initial.prior, initial.dimensions, state_sum / n_tokens)
        if n_tokens
        else initial
    )


def _score_with_broadcast(
    docs: DataFrame, model: LanguageModel, shared_words: int
) -> DataFrame:
    """Score without a shuffle. Non-broadcast words count as unseen and go in ``rare_words``."""
    frequent_words = (
        select_frequent_words(model.counts, shared_words).toArrow().combine_chunks()
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (frequent_words, model.alphabet, np.log(model.masses), model.network)
    )

    def score_batches(batches: Batches) -> Batches:
        counts, alphabet, log_masses, network = broadcast_model.value
        for batch in slice_batches(batches):
            words = _TOKEN_SPLITTER(batch["text"])
            contexts, targets = _build_examples(words, alphabet)
            log_shares = (
                network.log_probabilities(contexts, targets) - log_masses[targets]
            )
            word_indices = pc.index_in(words.distinct, value_set=counts["word"])
            train_counts = counts["count"].take(word_indices).fill_null(0).to_numpy()
            log_counts = np.log10(train_counts + _SMOOTHING)[words.codes]
            is_rare = (train_counts == 0)[words.codes]
            rare_offsets = sizes_to_offsets(is_rare)[words.bounds]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "n_tokens": np.diff(words.bounds),
                    "n_shared": np.diff(words.bounds - rare_offsets),
                    "log_counts": np.add.reduceat(log_counts, words.bounds[:-1]),
                    "log_shares": np.add.reduceat(log_shares, words.bounds[:-1])
                    / np.log(10),
                    "rare_words": to_list_array(
                        words.distinct.take(words.codes[is_rare]), rare_offsets
                    ),
                }
            )

    return map_batches(
        docs.select("doc_id", "text"),
        score_batches,
        "doc_id BIGINT, n_tokens BIGINT, n_shared BIGINT, log_counts DOUBLE, log_shares DOUBLE,"
        " rare_words ARRAY<STRING>",
    )
