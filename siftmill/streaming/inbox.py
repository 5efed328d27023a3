"""Stage every record from incoming order files with its source file name and record number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from siftmill.operators.quality import fails
from siftmill.plans.orders.cleaning import order_rules
from siftmill.plans.results import log
from siftmill.sources.delimited import EMPTY_IS_NULL, Dialect
from siftmill.sources.drifting import read_by_header
from siftmill.sources.files import base_name
from siftmill.sources.store import Commit, StoredTable
from siftmill.sources.tables import ORDER_RECORDS
from siftmill.streaming.runner import StreamConfig, start_stream
from siftmill.workspace import materialize_with_metrics

STAGED_ORDERS = StoredTable(
    "staged_orders",
    f"file_name STRING, record_no BIGINT, is_valid BOOLEAN, {ORDER_RECORDS.ddl}",
)
REJECTED_FILES = StoredTable("rejected_files", "file STRING, missing_columns STRING")


def start(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamConfig = StreamConfig(),
    dialect: Dialect = EMPTY_IS_NULL,
) -> StreamingQuery:
    """Start a stream that stages each CSV file once, including invalid and duplicate records.

    Columns are mapped using each file's own header. Files missing a required column are skipped
    and recorded in ``rejected_files``.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        batch_df, metrics = materialize_with_metrics(
            batch_df, rejected=count("missing_columns")
        )
        audit_columns = {
            "file_name": base_name("file"),
            "is_valid": ~fails(order_rules()),
        }
        commit.add(
            STAGED_ORDERS,
            batch_df.filter(col("record_no") > 0).withColumns(audit_columns),
        )
        if metrics["rejected"]:
            commit.add(REJECTED_FILES, batch_df.dropna(subset=["missing_columns"]))
            log.warning(
                "%d files lack required columns and were not loaded",
                metrics["rejected"],
            )

    reader = spark.readStream.options(**pace.source_options)
    return start_stream(
        read_by_header(reader, source, ORDER_RECORDS, dialect),
        output,
        process_batch,
        pace,
    )
