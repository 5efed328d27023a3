"""Maintain a product replica from a CDC log with late, out-of-order or duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftmill.operators.changes import drop_deleted
from siftmill.operators.dedup import keep_last
from siftmill.sources.delimited import Dialect
from siftmill.sources.drifting import read_records
from siftmill.sources.store import Commit, Store, StoredTable, hash_partition_expr
from siftmill.sources.tables import PRODUCT_CHANGE_LOG
from siftmill.streaming.runner import StreamConfig, start_stream

# Deleted products are kept as tombstones so that an older, late-arriving change cannot restore them.
REPLICA = StoredTable(
    "replica",
    "product_id STRING, product_name STRING, category STRING, price BIGINT, stock BIGINT,"
    " status STRING, last_change_id BIGINT, action STRING",
    lambda df: keep_last(df, ["product_id"], ["last_change_id"]),
    hash_partition_expr("product_id"),
    key="product_id",
)


def products(store: Store) -> DataFrame:
    """Return the latest version of each product by change ID, excluding deleted products."""
    return drop_deleted(store.read(REPLICA), "action").drop("action")


def start(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig = StreamConfig(),
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Start a stream that merges upserts and deletes from CSV files into the stored replica."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.upsert(
            REPLICA, batch_df.withColumnRenamed("change_id", "last_change_id")
        )

    reader = spark.readStream.options(**pace.source_options)
    changes_df = read_records(reader, source, PRODUCT_CHANGE_LOG, dialect)
    return start_stream(changes_df, output, process_batch, pace)
