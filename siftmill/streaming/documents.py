"""Streaming ingestion of nested order documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from siftmill.operators.dedup import keep_last
from siftmill.operators.ordering import with_row_numbers
from siftmill.plans.documents import normalise
from siftmill.plans.documents.loading import compute_order_amounts
from siftmill.sources.store import Commit, Store, StoredTable, hash_partition_expr
from siftmill.sources.tables import ORDER_DOCUMENTS
from siftmill.sources.text import (
    stream_document_bundles,
    stream_document_files,
    stream_document_packs,
)
from siftmill.streaming.runner import StreamConfig, start_stream
from siftmill.workspace import materialize, materialize_with_metrics, run_concurrently

_SEQUENCE_DDL = "doc_no BIGINT, order_place INT"

CUSTOMERS = StoredTable(
    "customers",
    f"customer_id STRING, name STRING, email STRING, {_SEQUENCE_DDL}",
    partial(keep_last, keys=["customer_id"], order_by=normalise.SEQUENCE_COLUMNS),
    hash_partition_expr("customer_id"),
    key="customer_id",
)
ORDERS = StoredTable(
    "orders",
    f"order_id STRING, customer_id STRING, order_date STRING, status STRING, {_SEQUENCE_DDL}",
    partial(keep_last, keys=["order_id"], order_by=normalise.SEQUENCE_COLUMNS),
    hash_partition_expr("order_id"),
    key="order_id",
)
ITEMS = StoredTable(
    "order_items",
    "order_id STRING, product_id STRING, product_name STRING, quantity BIGINT, price BIGINT,"
    f" {_SEQUENCE_DDL}, item_place INT",
)
UNREADABLE_DOCUMENTS = StoredTable("unreadable_documents", ORDER_DOCUMENTS.ddl)


def start(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig = StreamConfig(),
    bundles: bool = False,
    packs: bool = False,
) -> StreamingQuery:
    """Start a stream that upserts customers and orders and appends items in one commit per batch.

    By default each file is one JSON document, numbered by batch and then by file name. With
    ``packs``, each Parquet file contains many named documents, numbered the same way. With
    ``bundles``, the files are JSON Lines with ``doc_no`` and ``body`` fields. Corrupt documents
    are quarantined with their raw text.
    """
    if bundles and packs:
        raise ValueError("documents arrive in bundles or in packs, not in both")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        parsed_df = materialize(
            normalise.parse_documents(
                batch_df if bundles else _assign_doc_numbers(batch_df, commit)
            )
        )
        orders_df = normalise.get_loadable_orders(parsed_df)
        write_tasks = [
            partial(
                commit.upsert, CUSTOMERS, normalise.extract_customer_versions(orders_df)
            ),
            partial(
                commit.upsert, ORDERS, normalise.extract_header_versions(orders_df)
            ),
            partial(commit.add, ITEMS, normalise.explode_items(orders_df)),
            partial(
                commit.add,
                UNREADABLE_DOCUMENTS,
                normalise.get_corrupt_documents(parsed_df),
            ),
        ]
        run_concurrently(batch_df.sparkSession, write_tasks)

    read_named_documents = stream_document_packs if packs else stream_document_files
    read_stream = stream_document_bundles if bundles else read_named_documents
    return start_stream(
        read_stream(spark, source, **pace.source_options), output, process_batch, pace
    )


def _assign_doc_numbers(batch_df: DataFrame, commit: Commit) -> DataFrame:
    batch_df, metrics = materialize_with_metrics(batch_df, documents=count("*"))
    offset = commit.note.get("documents", 0)
    commit.note["documents"] = offset + metrics["documents"]
    numbered_df = with_row_numbers(batch_df, ["file"], "doc_no")
    return numbered_df.withColumn("doc_no", col("doc_no") + offset)


def order_overview(store: Store) -> DataFrame:
    """Return each order with its current customer name and item totals across all its versions."""
    orders_df = store.read(ORDERS).join(
        compute_order_amounts(store.read(ITEMS)), "order_id", "left"
    )
    customers_df = store.read(CUSTOMERS).select(
        "customer_id", col("name").alias("customer_name")
    )
    enriched_df = orders_df.fillna({"item_count": 0}).join(
        customers_df, "customer_id", "left"
    )
    return enriched_df.select(
        "order_id",
        "customer_id",
        "customer_name",
        "status",
        "item_count",
        "total_amount",
    )
