"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents are concatenated in a seeded order, once per allowed repeat, and split
into blocks with a fixed word count. Blocks are then allocated by the highest averages method:
the next goes to the source with the highest quotient ``target / (2 * blocks so far + 1)``. Any
consecutive range of allocations is close to proportional, so each output shard gets an integer
quota per source and is representative on its own. Seeded sampling then fills the quotas.

Everything runs as Spark SQL, and no task handles a whole source. Null is treated as a regular
source. Null and empty texts have size 0 and are never sampled. Duplicate rows count as separate
documents. Ties are broken by ascending source name, nulls last. The result depends on the rows and
the seed, not on row order or partitioning. Empty input produces an empty mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from siftmill.functions.base import ColumnLike, as_column
from siftmill.llm.columns import index_range, extract_words
from siftmill.llm.offsets import with_offsets
from siftmill.operators.joins import equi_join, lookup_join
from siftmill.operators.ordering import with_row_numbers
from siftmill.workspace import materialize_as_table, materialize_with_metrics

_QUOTIENTS_PER_ROW = 1024


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample ``volume`` times the corpus's words, each at most ``max_repeats`` times."""

    volume: float = 1.0
    max_repeats: int = 2
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(self.max_repeats, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"the volume must not be negative, and sizes must be positive: {self}"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``documents``: ``row_id``, ``source``, ``size`` and the passthrough columns as ``row``.
    ``targets``: ``source``, ``source_size`` and ``target``, in words.
    ``quotas``: the number of ``blocks`` per ``shard`` and ``source``.
    ``spans``: per ``shard`` and ``block``, the ``n_words`` from ``first_word`` of each ``row_id``.
    """

    documents: DataFrame
    targets: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with source targets and ``taken`` (words sampled, with repeats)."""
        sampled_counts = self.spans.groupBy("row_id").agg(
            F.sum("n_words").alias("taken")
        )
        doc_usage = self.documents.join(sampled_counts, "row_id", "left").fillna(
            {"taken": 0}
        )
        return lookup_join(doc_usage, self.targets, ["source"], null_safe=True)

    def whole_documents(self) -> DataFrame:
        """Return a document's passthrough columns once per sampled occurrence of its middle word.

        The few partially sampled documents are therefore either included in full or dropped.
        """
        mid_offset = _div("size", 2) - col("first_word")
        mid_spans = self.spans.filter((mid_offset >= 0) & (mid_offset < col("n_words")))
        with_counts = lookup_join(
            self.documents, mid_spans.groupBy("row_id").count(), ["row_id"], "inner"
        )
        return with_counts.select("row", explode(index_range(col("count")))).select(
            "row.*"
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in sorted order, nulls last."""
    ranked = with_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "n"
    )
    weights = array(*[lit(float(weight)) for weight in cycle])
    return ranked.select("source", weights[(col("n") - 1) % len(cycle)].alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    passthrough_cols: Sequence[str] = ("*",),
) -> MixPlan:
    """Plan a mix of ``docs``. Sources without a positive weight in ``weights`` are not sampled.

    The ``passthrough_cols`` are nested in a struct to avoid column name collisions.
    """
    documents = materialize_as_table(
        docs.select(
            monotonically_increasing_id().alias("row_id"),
            "source",
            F.size(extract_words("text")).cast("bigint").alias("size"),
            xxhash64(lit(config.seed), "doc_id", "text").alias("lot"),
            struct(*passthrough_cols).alias("row"),
        )
    )
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_with_metrics(
        _compute_target_sizes(sizes, weights, config), words=F.sum("target")
    )
    quotas = _allocate_block_quotas(
        sources, round((metrics["words"] or 0) / config.block_words), config
    )
    spans = equi_join(
        _split_into_blocks(documents, sources, config),
        _sample_blocks(quotas, sources, config),
        ["source", "block"],
        "inner",
        null_safe=True,
    )
    return MixPlan(
        documents.drop("lot"),
        sources.drop("source_start"),
        quotas.drop("first_draw"),
        spans,
    )


def _div(dividend: ColumnLike, divisor: Column | int) -> Column:
    return call_function("div", as_column(dividend), lit(divisor))


def _compute_target_sizes(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity.

    Sources are exhausted in order of capacity per unit weight. For each source, assuming all
    earlier ones are exhausted gives a candidate words-per-weight rate. The maximum is the true rate.
    """
    positive_weights = weights.filter(col("weight") > 0).groupBy("source")
    weighted_sources = equi_join(
        sizes,
        positive_weights.agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
        null_safe=True,
    )
    size = col("source_size")
    weight = col("weight")
    capacity = when(weight.isNotNull(), config.max_repeats * size).otherwise(0)
    global_window = Window.partitionBy()
    name_window = Window.orderBy("source")
    capacity_window = Window.orderBy(capacity / weight, "source")
    preceding_capacity = F.sum(capacity).over(capacity_window) - capacity
    remaining_weight = F.sum(weight).over(
        capacity_window.rowsBetween(0, Window.unboundedFollowing)
    )
    words_per_weight = (
        config.volume * F.sum(size).over(global_window) - preceding_capacity
    ) / remaining_weight
    return weighted_sources.withColumn("share", words_per_weight).select(
        "source",
        size,
        least(
            capacity.cast("double"), F.max("share").over(global_window) * weight
        ).alias("target"),
        (F.sum(size).over(name_window) - size).alias("source_start"),
    )


def _allocate_block_quotas(
    sources: DataFrame, total_blocks: int, config: MixConfig
) -> DataFrame:
    """Rank all sources' candidate blocks by quotient and allocate the top ``total_blocks``."""
    max_blocks = ceil(col("target") / config.block_words)
    batch_start = col("batch") * _QUOTIENTS_PER_ROW
    draws = sequence(
        batch_start, least(batch_start + _QUOTIENTS_PER_ROW, max_blocks) - 1
    )
    quotients = (
        sources.withColumn(
            "batch", explode(index_range(ceil(max_blocks / _QUOTIENTS_PER_ROW)))
        )
        .repartition(_get_shuffle_partitions(sources), "source", "batch")
        .select("source", "target", explode(draws).alias("draw"))
        .select(
            "source", "draw", (col("target") / (2 * col("draw") + 1)).alias("quotient")
        )
    )
    ranked = with_row_numbers(
        quotients, [desc("quotient"), asc_nulls_last("source")], "seat"
    )
    return (
        ranked.filter(col("seat") <= total_blocks)
        .groupBy(_div(col("seat") - 1, config.shard_blocks).alias("shard"), "source")
        .agg(count("*").alias("blocks"), F.min("draw").alias("first_draw"))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_blocks(
    quotas: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Sample blocks to fill the quotas. Each source epoch starts at a seeded block and wraps around.

    This way no word is repeated until all have been used, and few documents are split. The block
    that crosses an epoch boundary is sampled last.
    """
    draw = col("draw")
    size = col("source_size")
    block_size = config.block_words
    epoch = _div(draw * block_size, size)
    start = _div(epoch * size + block_size - 1, block_size)
    end = _div((epoch + 1) * size, block_size)
    rotation = pmod(xxhash64(lit(config.seed), "source", epoch), end - start)
    block = when(
        draw < end, start + (draw - start + rotation) % (end - start)
    ).otherwise(draw)
    draws = sequence("first_draw", col("first_draw") + col("blocks") - 1)
    return (
        lookup_join(quotas, sources, ["source"], "inner", null_safe=True)
        .withColumn("draw", explode(draws))
        .select("shard", "source", block.alias("block"))
    )


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Split each document into spans at its source's block boundaries, for every epoch."""
    non_empty_docs = documents.filter(col("size") > 0).drop("row")
    doc_offsets = with_offsets(
        non_empty_docs, ["source", "lot", "row_id"], "size", "offset"
    )
    offset_in_source = col("offset") - col("source_start")
    start = col("start")
    end = col("start") + col("size")
    block_size = config.block_words
    span_start = greatest(start, col("block") * block_size)
    return (
        lookup_join(doc_offsets, sources, ["source"], "inner", null_safe=True)
        .withColumn("pass", explode(index_range(lit(config.max_repeats))))
        .withColumn("start", col("pass") * col("source_size") + offset_in_source)
        .withColumn(
            "block",
            explode(sequence(_div(start, block_size), _div(end - 1, block_size))),
        )
        .select(
            "source",
            "block",
            "row_id",
            "size",
            (span_start - start).alias("first_word"),
            (least(end, (col("block") + 1) * block_size) - span_start).alias("n_words"),
        )
    )
