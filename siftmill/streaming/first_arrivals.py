"""Streaming deduplication that keeps the first row per key rather than an arbitrary one.

Spark's ``dropDuplicates`` tracks keys in its state store, so the cost of a batch does not grow
with history. However, it keeps an arbitrary row among duplicates within a batch. It is therefore
used only to flag new keys, and the first row for each is selected from the batch itself.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, current_timestamp, lit, min_by, struct

from siftmill.operators.reshape import union_by_name


@dataclass(frozen=True)
class StreamDeduplicator:
    """Keep the first row per ``key`` by ``order_by``, assuming rows arrive in that order.

    Keys are retained indefinitely by default. Setting ``forget_after`` (e.g. ``14 days``) bounds
    the state with a processing-time watermark; a duplicate arriving after that is treated as new.
    """

    key: str
    order_by: str
    forget_after: str | None = None

    def announce(self, stream_df: DataFrame) -> DataFrame:
        """Union the stream with one marker row for the first occurrence of each key."""
        keys_df = stream_df.select(self.key)
        if self.forget_after:
            timestamped_df = keys_df.withColumn("_seen_at", current_timestamp())
            watermarked_df = timestamped_df.withWatermark("_seen_at", self.forget_after)
            new_keys_df = watermarked_df.dropDuplicatesWithinWatermark([self.key]).drop(
                "_seen_at"
            )
        else:
            new_keys_df = keys_df.dropDuplicates()
        return union_by_name([stream_df, new_keys_df.withColumn("_is_new", lit(True))])

    def pick(self, batch_df: DataFrame) -> DataFrame:
        """Return the first row for each new key in a micro-batch produced by ``announce``."""
        value_columns = [
            name for name in batch_df.columns if name not in (self.key, "_is_new")
        ]
        return (
            batch_df.groupBy(self.key)
            .agg(
                min_by(struct(*value_columns), self.order_by).alias("_first"),
                bool_or("_is_new").alias("_is_new"),
            )
            .filter("_is_new")
            .select(self.key, "_first.*")
        )
