"""A document quality classifier: a small calibrated network over pooled word vectors.

The word vectors are learned from the whole corpus without labels. Only the network is trained on
a bounded sample of labelled documents. A document's score depends only on its full text.

Null text is scored as an empty string. Null ids, duplicate ids and duplicate rows pass through.
Null labels and labels with a null or unknown id are ignored; multiple labels for one id are
averaged. With no labels, every score is 0.5. Empty input produces no rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from siftmill.llm.batches import flatten_lists
from siftmill.llm.network import Network, fit_network
from siftmill.llm.word_vectors import WordVectors, learn_word_vectors


@dataclass(frozen=True)
class Classifier:
    """A trained classifier. Word vectors are stored as a table in the session's shared folder."""

    vectors: WordVectors
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row."""
        texts = docs.select("doc_id", "text")
        return self.vectors.pool(texts, self.network.probabilities, "score DOUBLE")


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_size: int = 32,
    seed: int = 0,
) -> Classifier:
    """Train a classifier on a seeded sample of at most ``max_examples`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``label`` (0 or 1).
    """
    vectors = learn_word_vectors(docs, seed=seed)
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    keyed_texts = texts.select(
        xxhash64(sample_key, "text").alias("lot"), "label", "text"
    )
    pooled = vectors.pool(
        keyed_texts, list, "features ARRAY<FLOAT>", waves=1
    ).dropDuplicates(["lot"])
    examples = pooled.orderBy("lot").limit(max_examples).toArrow()
    features = flatten_lists(examples["features"])[0].reshape(-1, vectors.pooled_size)
    return Classifier(
        vectors, fit_network(features, examples["label"].to_numpy(), hidden_size, seed)
    )
