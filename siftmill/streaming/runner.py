"""Apply streaming micro-batches to a store with exactly-once semantics."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftmill.errors import DataError
from siftmill.session import temporary_settings
from siftmill.sources import files
from siftmill.sources.store import Commit, Store

# Keep state on disk rather than on the heap, checkpoint only each batch's changes, and skip the
# extra key lookup for the row count metric. Existing session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files more than a week older than the newest one it has seen, which
# would skip backfill files moved in with their original modification times.
_UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, per-batch file limit and state partitioning settings for a stream.

    With an ``interval`` such as ``1 minute``, the stream runs until stopped. Without one, it
    processes the available files and exits; the next run resumes from the checkpoint.

    ``state_partitions`` is fixed when the stream first starts and defaults to the session's
    number of shuffle partitions.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    @property
    def source_options(self) -> dict[str, object]:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return {
            "recursiveFileLookup": True,
            "maxFileAge": _UNLIMITED_FILE_AGE,
            **rate_limit,
        }

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def open_store(spark: SparkSession, output: str) -> Store:
    """Open the latest store snapshot for the stream that writes to ``output``."""
    return Store(spark, f"{output}/state")


def start_stream(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, Commit], object],
    config: StreamConfig,
    refresh_reports: Callable[[Store], object] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch inside a commit, then ``refresh_reports`` if set.

    Spark replays a batch if the query stopped before checkpointing it. Each commit records the
    batch ID, so replaying a committed batch only refreshes the reports. Batch IDs are specific to
    a checkpoint, so the stream fails if either the checkpoint or the store was reset.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{output}/checkpoint"
    store = open_store(spark, output)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text_file(spark, f"{checkpoint_path}/metadata")
        )["id"]
        last_batch_id = store.progress.get("batch_no", -1)
        if (
            store.progress.get("query_id", query_id) != query_id
            or batch_id > last_batch_id + 1
        ):
            raise DataError(
                f"{checkpoint_path} and {store.path} belong to different runs"
            )
        if batch_id > last_batch_id:
            with store.commit(query_id=query_id, batch_no=batch_id) as commit:
                process_batch(batch_df, commit)
        else:
            # Upstream stateful operators update their state only if the batch is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        if refresh_reports:
            refresh_reports(store)

    settings = {
        key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
    }
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    with temporary_settings(spark, settings):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**config.trigger)
            .foreachBatch(on_batch)
            .start()
        )
