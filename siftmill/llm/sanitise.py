"""Redaction of personal data (PII) and of terms that could be used to re-identify it.

The protected *entities* are the direct identifiers in the corpus. Masking one is not enough if a
surname or street name that only co-occurs with it remains in the text. Following Sanchez and
Batet's C-sanitisation, a term ``t`` discloses this fraction of the information in an entity ``e``::

    disclosure = PMI(e; t) / IC(e) = 1 - log p(e | t) / log p(e)

The score is 1 if the term always implies the entity, and 0 or less if it is uninformative. A term
that reaches the threshold is generalised to a prefix. If the prefix also discloses too much, or is
the whole term, the term is redacted. This applies to every document that contains the entity, and
to the whole corpus once the pair co-occurs in enough distinct contexts.

Everything runs as Spark SQL. Terms are sequences of letters and digits, compared in lower case.
Each row is processed on its full text alone, so null or duplicate ids pass through and duplicate
rows get identical results. Null text has no spans and stays null. Empty input produces no rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    every,
    explode,
    flatten,
    format_string,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    struct,
    substring,
    substring_index,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from siftmill.functions.base import evaluate_once
from siftmill.llm.columns import let, extract_matches, null_to_empty, prefix_scan
from siftmill.llm.identifiers import entity_of, find_identifiers
from siftmill.llm.spans import (
    find_spans,
    text_between_spans,
    drop_nested_spans,
    replace_spans,
)
from siftmill.operators.joins import lookup_join
from siftmill.workspace import materialize_as_table

TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

# Sentinel cue paired with every entity, so its count gives the entity's document frequency.
_ANY_ENTITY = ""


@dataclass(frozen=True)
class DisclosureThresholds:
    """Thresholds for classifying a term as sensitive.

    A term must occur within ``window`` terms of the entity at least once and have a disclosure
    score of at least ``threshold``. If it does so in ``min_contexts`` distinct contexts, it is
    masked even in documents without the entity. Generalisation keeps ``stem_length`` characters.
    """

    threshold: float = 0.95
    window: int = 8
    min_contexts: int = 3
    stem_length: int = 2

    def stem(self, term: Column) -> Column:
        return concat(substring(term, 1, self.stem_length), lit("*"))

    def cues(self, terms: Column) -> Column:
        """Return the distinct lowercase terms and their stems, which are scored the same way."""
        return let(
            _distinct_lowercase(terms),
            lambda lowercased: array_union(
                lowercased, transform(lowercased, lambda t: self.stem(t))
            ),
        )


def compute_disclosure_scores(
    docs: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Score every entity-cue pair that co-occurs within the context window.

    Returns ``entity`` (a hash), ``cue``, ``contexts`` and ``disclosure``. Documents with identical
    mention contexts count as one positive observation, regardless of the number of duplicates.
    Each document that contains the cue without the entity counts as one negative observation.
    """
    mention_docs = materialize_as_table(_extract_mentions(docs, thresholds))
    co_occurrences = materialize_as_table(
        _count_co_occurrences(mention_docs, thresholds)
    )
    entity_counts = co_occurrences.filter(col("cue") == _ANY_ENTITY).select(
        "entity", col("documents").alias("entity_documents")
    )
    cue_counts = (
        docs.select(
            explode(thresholds.cues(extract_matches("text", TERM_PATTERN))).alias("cue")
        )
        .groupBy("cue")
        .agg(count("*").alias("cue_documents"))
        .join(co_occurrences.select("cue").distinct(), "cue", "semi")
    )
    window_pairs = lookup_join(co_occurrences, entity_counts, ["entity"], "inner")
    # Skip the recount for cues that are within the window in all of the entity's documents.
    pairs_to_recount = window_pairs.filter(col("documents") < col("entity_documents"))
    pairs = lookup_join(window_pairs, cue_counts, ["cue"], "inner").join(
        _count_shared_documents(mention_docs, pairs_to_recount, thresholds),
        ["entity", "cue"],
        "left",
    )
    cue_only_count = greatest(
        col("cue_documents") - coalesce("shared", "documents"), lit(0)
    )
    prior = col("entity_documents") / max(docs.count(), 1)
    posterior = col("contexts") / (col("contexts") + cue_only_count)
    disclosure = coalesce(1 - try_divide(log(posterior), log(prior)), lit(0.0))
    return pairs.select("entity", "cue", "contexts", disclosure.alias("disclosure"))


def find_sensitive_terms(
    docs: DataFrame, thresholds: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Find the terms whose disclosure score reaches the threshold.

    Returns ``term``, ``entity``, the maximum ``disclosure`` and ``replacement``. Each row applies
    to the documents that contain its ``entity``, or to all documents if ``entity`` is null.
    """
    scope = when(col("contexts") < thresholds.min_contexts, col("entity"))
    sensitive_cues = materialize_as_table(
        compute_disclosure_scores(docs, thresholds)
        .filter(col("disclosure") >= thresholds.threshold)
        .groupBy(col("cue").alias("term"), scope.alias("entity"))
        .agg(F.max("disclosure").alias("disclosure"))
    )
    is_stem = col("term").endswith("*")
    terms = sensitive_cues.filter(~is_stem).withColumn(
        "stem", thresholds.stem(col("term"))
    )
    stems = (
        sensitive_cues.filter(is_stem)
        .groupBy("term")
        .max("disclosure")
        .toDF("stem", "stem_disclosure")
    )
    is_stem_safe = col("stem_disclosure").isNull() & (
        length("term") > thresholds.stem_length
    )
    replacement = when(is_stem_safe, col("stem")).otherwise(REDACTION_PLACEHOLDER)
    return lookup_join(terms, stems, ["stem"]).select(
        "term", "entity", "disclosure", replacement.alias("replacement")
    )


def find_personal_data(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` to redact for each row.

    ``terms`` is the output of ``find_sensitive_terms`` for this or another corpus. If it has no
    ``entity`` column, its terms apply to all documents.

    Identifier spans come first, ordered by kind and start, followed by the term spans outside
    them. A span's ``value`` is its replacement, so the result itself contains no personal data.
    """
    return _with_spans(docs, terms).select("row.doc_id", "spans")


def sanitise(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Redact every span found by ``find_personal_data``, leaving the rest of ``docs`` unchanged."""
    text = col("row.text")
    redacted = let(
        drop_nested_spans(col("spans")), lambda spans: replace_spans(text, spans)
    )
    row = col("row").withField(
        "text", when(F.size("spans") > 0, redacted).otherwise(text)
    )
    return _with_spans(docs, terms).select(row.alias("row")).select("row.*")


def _distinct_lowercase(terms: Column) -> Column:
    return array_distinct(transform(terms, lambda term: lower(term)))


def _extract_mentions(docs: DataFrame, thresholds: DisclosureThresholds) -> DataFrame:
    """Return ``text`` and ``mentions`` for each document that contains an identifier.

    Each mention holds an entity and the terms in its context window.
    """
    text = null_to_empty("text")

    def build_mention(span: Column, terms: Column, position: Column) -> Column:
        n_before = least(position, lit(thresholds.window))
        context_terms = F.slice(
            terms, position - n_before + 1, n_before + thresholds.window
        )
        return struct(entity_of(span).alias("entity"), context_terms.alias("terms"))

    def build_mentions(spans: Column) -> Column:
        def attach_context(gap_terms: Column) -> Column:
            offsets = prefix_scan(
                transform(gap_terms, lambda gap: F.size(gap)),
                lambda acc, size: acc + size,
            )
            positions = F.slice(offsets, 2, F.size(spans))
            return let(
                flatten(gap_terms),
                lambda terms: zip_with(
                    spans, positions, lambda span, pos: build_mention(span, terms, pos)
                ),
            )

        return let(
            transform(
                text_between_spans(text, spans),
                lambda gap: extract_matches(gap, TERM_PATTERN),
            ),
            attach_context,
        )

    mentions = let(
        find_identifiers(text),
        lambda spans: when(
            F.size(spans) > 0, let(drop_nested_spans(spans), build_mentions)
        ),
    )
    return docs.select("text", evaluate_once(mentions).alias("mentions")).dropna(
        subset=["mentions"]
    )


def _count_shared_documents(
    mention_docs: DataFrame, pairs: DataFrame, thresholds: DisclosureThresholds
) -> DataFrame:
    """Count the ``shared`` documents where entities and cues from ``pairs`` co-occur at any distance."""

    def explode_and_filter(values: Column, col_name: str) -> DataFrame:
        texts = mention_docs.select(
            xxhash64("text").alias("text_hash"), values.alias("values")
        )
        exploded = texts.select("text_hash", explode("values").alias(col_name))
        return lookup_join(
            exploded, pairs.select(col_name).distinct(), [col_name], "semi"
        )

    entities = explode_and_filter(array_distinct("mentions.entity"), "entity")
    return (
        entities.groupBy("text_hash", "entity")
        .agg(count("*").alias("copies"))
        .join(
            explode_and_filter(
                thresholds.cues(extract_matches("text", TERM_PATTERN)), "cue"
            ).distinct(),
            "text_hash",
        )
        .groupBy("entity", "cue")
        .agg(F.sum("copies").alias("shared"))
    )


def _count_co_occurrences(
    mention_docs: DataFrame, thresholds: DisclosureThresholds
) -> DataFrame:
    """Count ``documents`` and distinct ``contexts`` for each entity-cue pair within the window."""

    def build_pairs(mention: Column) -> Column:
        cues = array_append(thresholds.cues(mention.terms), _ANY_ENTITY)
        return transform(
            cues, lambda cue: concat_ws(" ", mention.entity.cast("string"), cue)
        )

    # Encode pairs as strings: array_distinct hashes strings but compares structs pairwise.
    pairs = array_distinct(flatten(transform("mentions", build_pairs)))
    return (
        mention_docs.select(xxhash64("mentions").alias("context"), pairs.alias("pairs"))
        .select("context", explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("documents"), count_distinct("context").alias("contexts"))
        .select(
            substring_index("pair", " ", 1).cast("bigint").alias("entity"),
            substring_index("pair", " ", -1).alias("cue"),
            "documents",
            "contexts",
        )
    )


def _build_redaction_rules(terms: DataFrame) -> DataFrame:
    """Return each ``term``, its ``replacement`` and the ``entities`` it applies to (null if global)."""
    entity = col("entity") if "entity" in terms.columns else lit(None).cast("bigint")
    entities = when(every(entity.isNotNull()), collect_set(entity))
    return terms.groupBy("term").agg(
        F.min("replacement").alias("replacement"), entities.alias("entities")
    )


def _with_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each input row as a ``row`` struct, with the ``spans`` to redact.

    Only texts that contain a sensitive term are scanned for term spans.
    """
    text_hash = xxhash64("text").alias("text_hash")
    doc_terms = docs.select(text_hash, "text").select(
        "text_hash",
        explode(_distinct_lowercase(extract_matches("text", TERM_PATTERN))).alias(
            "term"
        ),
    )
    rules = (
        lookup_join(doc_terms, _build_redaction_rules(terms), ["term"], "inner")
        .groupBy("text_hash")
        .agg(collect_set(struct("term", "replacement", "entities")).alias("rules"))
    )
    docs_with_rules = lookup_join(
        docs.select(text_hash, struct("*").alias("row")), rules, ["text_hash"]
    )
    text = null_to_empty("row.text")

    def build_replacement_map(entities: Column) -> Column:
        applicable_rules = F.filter(
            "rules",
            lambda rule: rule.entities.isNull()
            | arrays_overlap(rule.entities, entities),
        )
        return let(
            applicable_rules,
            lambda matched: map_from_arrays(matched.term, matched.replacement),
        )

    def find_term_spans(replacements: Column) -> Column:
        def set_replacement(span: Column) -> Column:
            return span.withField(
                "value", try_element_at(replacements, lower(span.value))
            )

        candidate_spans = transform(
            find_spans(text, TERM_PATTERN, TERM_KIND), set_replacement
        )
        return F.filter(candidate_spans, lambda span: span.value.isNotNull())

    def build_redaction_spans(identifiers: Column) -> Column:
        masked = transform(
            identifiers,
            lambda span: span.withField(
                "value", format_string("[%s]", upper(span.kind))
            ),
        )
        replacements = let(transform(identifiers, entity_of), build_replacement_map)
        spans = drop_nested_spans(concat(masked, let(replacements, find_term_spans)))
        term_spans = F.filter(spans, lambda span: span.kind == TERM_KIND)
        return when(isnull("rules"), masked).otherwise(concat(masked, term_spans))

    return docs_with_rules.select(
        "row",
        evaluate_once(let(find_identifiers(text), build_redaction_spans)).alias(
            "spans"
        ),
    )
