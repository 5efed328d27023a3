"""Corpus pipeline: filter, deduplicate, sanitise, mix and tokenize raw documents.

Each stage takes the session, the previous stage's output and the warehouse directory. All stages
except the last preserve the input schema and update ``n_chars`` when the text changes. See each
stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from siftmill.llm import bpe, mixing, quality_rules, sanitise, simhash
from siftmill.llm.queries import MIX_CONFIG, NEAR_DUPLICATE_CONFIG, SOURCE_WEIGHTS
from siftmill.llm.tables import DOCUMENTS
from siftmill.llm.tokenizer import WordTokenizer, default_tokenizer_file
from siftmill.workspace import materialize_as_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return quality_rules.filter_by_policy(docs, quality_rules.STANDARD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, without dropping rows."""
    masked_df = sanitise.sanitise(docs, sanitise.find_sensitive_terms(docs))
    return masked_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents (zero to two copies each) to match the target source weights."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, MIX_CONFIG).whole_documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, the decoded ``text`` and ``n_tokens``."""
    tokenizer = WordTokenizer(default_tokenizer_file())
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    return decoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the warehouse's documents, materializing each result as Parquet."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
