"""Queries that run each corpus operator over a full warehouse with production settings.

Texts, spans and ids are reported as digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from siftmill.functions.base import null_as_false
from siftmill.llm import (
    bpe,
    mixing,
    neighbours,
    quality_rules,
    repeats,
    sanitise,
    simhash,
)
from siftmill.llm.identifiers import IDENTIFIER_PATTERNS
from siftmill.llm.language_model import score_texts, train_language_model
from siftmill.llm.quality_classifier import train_classifier
from siftmill.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS
from siftmill.llm.token_files import read_token_files, write_token_files
from siftmill.llm.tokenizer import WordTokenizer, default_tokenizer_file
from siftmill.workspace import scratch_path

SOURCE_WEIGHTS = 5, 2, 1
MIX_CONFIG = mixing.MixConfig(volume=1.5, max_repeats=2)
NEAR_DUPLICATE_CONFIG = simhash.SimHashConfig(shingle_words=3, max_bits=2)

QUALITY_SCORE_THRESHOLD = 0.3
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
REPEAT_WINDOW_WORDS = 20


def quality_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score every document with the quality classifier, holding out 20% of the labels."""
    docs = DOCUMENTS.load(spark, warehouse)
    held_out = _in_fold(0)
    labels = (
        LABELS.load(spark, warehouse)
        .filter(~held_out)
        .withColumnRenamed("quality", "label")
    )
    return (
        train_classifier(docs, labels)
        .score(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "score",
            (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def source_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    docs = DOCUMENTS.load(spark, warehouse)
    mix = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG, ["doc_id"]
    )
    return mix.usage().select(
        "row.doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score every document with a language model trained on 80% of the corpus."""
    docs = DOCUMENTS.load(spark, warehouse)
    held_out = _in_fold(1)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each document's PII spans: direct identifiers and terms that could disclose them."""
    docs = DOCUMENTS.load(spark, warehouse)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    identifier_kinds = [identifier.kind for identifier in IDENTIFIER_PATTERNS]
    return sanitise.find_personal_data(
        docs, sanitise.find_sensitive_terms(docs)
    ).select(
        "doc_id",
        *map(count_spans, identifier_kinds),
        sha2(format_spans(filter_spans(*identifier_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(sanitise.TERM_KIND),
    )


def nearest_neighbours(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = EMBEDDINGS.load(spark, warehouse)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NUM_NEIGHBOURS)


def token_file_round_trip(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the corpus as token files, read them back and summarise each document."""
    path = scratch_path(spark, "tokens")
    tokenizer = WordTokenizer(default_tokenizer_file())
    write_token_files(DOCUMENTS.load(spark, warehouse), tokenizer, path, end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each document's metrics, failed rules and filter result under the standard policy."""
    metrics_df = quality_rules.compute_quality_metrics(DOCUMENTS.load(spark, warehouse))
    return quality_rules.apply_policy(metrics_df, quality_rules.STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL.keeps(col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def bpe_round_trip(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encode every document with BPE, then decode it again."""
    tokenizer = WordTokenizer(default_tokenizer_file())
    encoded = bpe.encode(DOCUMENTS.load(spark, warehouse), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarise each document after removing 20-word windows that occur earlier in the corpus."""
    return repeats.remove_repeats(
        DOCUMENTS.load(spark, warehouse), REPEAT_WINDOW_WORDS
    ).select("doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(
        DOCUMENTS.load(spark, warehouse), NEAR_DUPLICATE_CONFIG
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, one of five folds. Null ids match no fold."""
    return null_as_false(crc32(col("doc_id").cast("string")) % 5 == fold)
