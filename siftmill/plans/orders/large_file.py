"""Resumable, chunked loading of a single large order file that has no line numbers."""

from dataclasses import replace
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from siftmill.errors import DataError
from siftmill.functions.numbers import total
from siftmill.plans.orders.cleaning import tally_orders
from siftmill.plans.orders.seen_ids import SEEN_IDS, is_new, flag_seen_orders
from siftmill.plans.results import JobResult, finish
from siftmill.sources.delimited import Dialect, read_csv, with_line_numbers
from siftmill.sources.pieces import content_digest, split_into_chunks
from siftmill.sources.store import Commit, Store, StoredTable
from siftmill.sources.tables import ORDER_RECORDS
from siftmill.workspace import materialize_with_metrics, run_concurrently

PIECE_ROWS = 50_000

_NUMBERED_RECORDS = replace(
    ORDER_RECORDS, ddl=f"_record BIGINT, {ORDER_RECORDS.ddl}", arrival="_record"
)
_COUNT_COLUMNS = "rows_in", "invalid_rows", "duplicate_rows", "kept_rows"

# Bucketed by order ID, so this table also serves as the seen-ID lookup for deduplication.
ORDERS = replace(
    SEEN_IDS,
    name="orders",
    ddl="record_no BIGINT, "
    + ORDER_RECORDS.ddl.replace("_date STRING", "_date TIMESTAMP_NTZ"),
)
CHUNK_AUDIT_TABLE = StoredTable(
    "ledger",
    ", ".join(
        f"{column} BIGINT" for column in ("piece_no", *_COUNT_COLUMNS, "kept_quantity")
    ),
)


def run(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    piece_rows: int = PIECE_ROWS,
    max_pieces: int | None = None,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Append the first valid record of each order to ``orders``, in chunks of ``piece_rows``.

    Each chunk's orders and its audit row in ``ledger`` are committed atomically to the store at
    ``output_path``. A rerun resumes from the first uncommitted chunk, or raises ``DataError`` if
    the file's records have changed since the load started.
    """
    store = Store(spark, output_path)
    raw_records = read_csv(
        spark, source_path, _NUMBERED_RECORDS, dialect, needs_header=True
    )
    records = with_line_numbers(raw_records, "_record").withColumnRenamed(
        "_record", "record_no"
    )
    digest = records.agg(
        content_digest(col("record_no"), ORDER_RECORDS.schema.names)
    ).first()[0]
    if store.progress.get("content", digest) != digest:
        raise DataError(
            f"{source_path} was replaced after {output_path} began to load it"
        )

    relative_offset = col("record_no") - store.progress.get("records", 0)
    for chunk in islice(
        split_into_chunks(
            records.filter(relative_offset > 0), relative_offset, piece_rows
        ),
        max_pieces,
    ):
        with store.commit(content=digest) as commit:
            _load_chunk(chunk, commit)

    audit_log = store.read(CHUNK_AUDIT_TABLE)
    summary = audit_log.agg(
        count("*").alias("pieces"),
        *[total(column).alias(column) for column in _COUNT_COLUMNS],
    )
    outputs = {"orders": store.read(ORDERS), "ledger": audit_log}
    return finish("large order file", outputs, **summary.first().asDict())


def _load_chunk(chunk: DataFrame, commit: Commit) -> None:
    value_columns = chunk.drop("order_id").columns
    orders_with_counts = tally_orders(
        chunk.withColumn("line_no", col("record_no")), value_columns
    )
    flagged_orders, counts = materialize_with_metrics(
        flag_seen_orders(orders_with_counts, commit.store, ORDERS),
        rows_in=total("copies"),
        invalid_rows=total(when(~col("is_valid"), col("copies"))),
        kept_rows=count_if(is_new()),
        kept_quantity=total(when(is_new(), col("quantity"))),
    )
    counts["duplicate_rows"] = (
        counts["rows_in"] - counts["invalid_rows"] - counts["kept_rows"]
    )
    writes = [
        partial(commit.add, ORDERS, flagged_orders.filter(is_new())),
        partial(
            commit.add_row,
            CHUNK_AUDIT_TABLE,
            piece_no=commit.store.version + 1,
            **counts,
        ),
    ]
    run_concurrently(chunk.sparkSession, writes)
    commit.note["records"] = commit.note.get("records", 0) + counts["rows_in"]
