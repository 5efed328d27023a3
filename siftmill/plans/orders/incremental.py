"""Incremental order rollup, processed in chunks to support growing feeds and interrupted runs.

Progress is tracked as an offset (``place``) within a record sequence (``series``). Records with
line numbers share one sequence across all files. Otherwise, each file is its own sequence,
identified by a content hash, and the offset is the row number within that file.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from siftmill.operators.dedup import keep_first
from siftmill.operators.joins import lookup_join
from siftmill.operators.ordering import positions_to_row_numbers, with_row_numbers
from siftmill.plans.orders import rollup
from siftmill.plans.orders.cleaning import tally_orders
from siftmill.plans.orders.seen_ids import SEEN_IDS, is_new, flag_seen_orders
from siftmill.plans.results import JobResult, finish, log
from siftmill.sources import files
from siftmill.sources.delimited import Dialect, has_file_positions, read_csv
from siftmill.sources.outputs import publish_with_counts
from siftmill.sources.pieces import content_digest, split_into_chunks
from siftmill.sources.store import Commit, Store, StoredTable
from siftmill.sources.tables import ORDER_FEED
from siftmill.workspace import materialize, run_concurrently

CHUNK_ROWS = 500_000_000

TOTALS = StoredTable(
    "totals",
    f"region STRING, category STRING, hour INT, {rollup.MEASURES_DDL}",
    rollup.add_up,
)
OFFSETS = StoredTable("progress", "series STRING, last_place BIGINT")
PROCESSED_FILES = StoredTable(
    "finished_files", "file STRING, size BIGINT, modified TIMESTAMP"
)

_LINE_NO_SERIES = "line_no"


def merge_chunk(chunk: DataFrame, commit: Commit) -> None:
    """Merge a raw chunk into the totals, counting orders seen in earlier chunks as duplicates."""
    flagged_orders = materialize(
        flag_seen_orders(tally_orders(chunk, rollup.SALE_COLUMNS), commit.store)
    )
    end_offsets = chunk.groupBy("series").agg(F.max("place").alias("last_place"))
    writes = [
        partial(
            commit.rewrite_with, TOTALS, rollup.aggregate_order_totals(flagged_orders)
        ),
        partial(commit.add, SEEN_IDS, flagged_orders.filter(is_new())),
        partial(commit.add, OFFSETS, end_offsets),
    ]
    run_concurrently(chunk.sparkSession, writes)


def run(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    piece_rows: int = CHUNK_ROWS,
    max_pieces: int | None = None,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Aggregate unprocessed CSV records and rewrite the three sales reports.

    Records are processed in chunks of ``piece_rows``, ordered by line number if present, or else
    by file name and position. Seen IDs, totals and offsets are committed to ``<output_path>/state``
    after each chunk, so a later run resumes from the last commit. Redelivered numbered lines are
    counted once, as is an unnumbered file redelivered under any name. A replaced file is reread.
    """
    store = Store(spark, f"{output_path}/state")
    chunks_loaded = 0
    new_files = materialize(_find_unprocessed_files(source_path, store))
    if paths := [
        files.escape_glob_path(row.file) for row in new_files.select("file").collect()
    ]:
        feed = read_csv(spark, paths, ORDER_FEED, dialect, mandatory=["line_no"])
        for chunk in split_into_chunks(
            _get_pending_records(feed, store), col("number"), piece_rows
        ):
            if chunks_loaded == max_pieces:
                break
            with store.commit() as commit:
                merge_chunk(chunk, commit)
            chunks_loaded += 1
        else:
            with store.commit() as commit:
                commit.add(PROCESSED_FILES, new_files)
    totals = store.read(TOTALS)
    reconciliation_counts = totals.agg(
        *[expr.alias(name) for name, expr in rollup.reconciliation_aggregates().items()]
    )
    outputs, output_counts = publish_with_counts(
        rollup.build_reports(totals), output_path
    )
    metrics = {
        "pieces_loaded": chunks_loaded,
        **reconciliation_counts.first().asDict(),
        **output_counts,
    }
    return finish("incremental order rollup", outputs, **metrics)


def _find_unprocessed_files(source_path: str, store: Store) -> DataFrame:
    processed_files = store.read(PROCESSED_FILES)
    return files.describe_files(store.spark, source_path).join(
        processed_files, processed_files.columns, "anti"
    )


def _get_pending_records(feed: DataFrame, store: Store) -> DataFrame:
    """Return each record past the committed offsets once.

    Adds ``series`` (sequence ID), ``place`` (offset) and ``number`` (row number for chunking).
    """
    committed_offsets = (
        store.read(OFFSETS).groupBy("series").agg(F.max("last_place").alias("done"))
    )
    if has_file_positions(feed, "line_no"):
        with_offsets = lookup_join(
            _with_file_offsets(feed), committed_offsets, ["series"]
        )
        return with_offsets.filter(col("place") > coalesce("done", lit(0)))

    if checkpoint := committed_offsets.filter(col("series") == _LINE_NO_SERIES).first():
        if skipped_count := feed.filter(col("line_no") <= checkpoint.done).count():
            log.warning(
                "skipped %d lines: the rollup is already past line %d",
                skipped_count,
                checkpoint.done,
            )
        feed = feed.filter(col("line_no") > checkpoint.done)
    numbered = with_row_numbers(
        keep_first(feed, ["line_no"], feed.columns), ["line_no"], "number"
    )
    return numbered.withColumns(
        {"series": lit(_LINE_NO_SERIES), "place": col("line_no")}
    )


def _with_file_offsets(feed: DataFrame) -> DataFrame:
    """Add per-file offsets, deduplicating files by content and keeping the first by name."""
    numbered = positions_to_row_numbers(
        feed.withColumn("file", files.file_path()), "line_no"
    )
    base_offsets = numbered.groupBy("file").agg((F.min("line_no") - 1).alias("before"))
    offset = col("line_no") - col("before")
    with_offsets = lookup_join(numbered, base_offsets, ["file"], "inner").withColumn(
        "place", offset
    )
    digest = content_digest(col("place"), feed.drop("line_no").columns)
    unique_files = keep_first(
        with_offsets.groupBy("file").agg(digest.alias("series")), ["series"], ["file"]
    )
    return lookup_join(with_offsets, unique_files, ["file"], "inner").select(
        *feed.columns, "series", "place", col("line_no").alias("number")
    )
