"""Track the order ids counted by earlier loads, to deduplicate across loads.

The table is bucketed by id, so a load shuffles only its own rows regardless of history size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from siftmill.operators.dedup import mark_seen
from siftmill.sources.store import Store, StoredTable

SEEN_IDS = StoredTable("seen_ids", "order_id STRING", bucketed_by="order_id")


def flag_seen_orders(
    order_counts: DataFrame, store: Store, seen_ids_table: StoredTable = SEEN_IDS
) -> DataFrame:
    """Add ``is_seen`` to the result of ``cleaning.tally_orders``."""
    return mark_seen(
        store.aligned_with(seen_ids_table, order_counts),
        store.read(seen_ids_table),
        "order_id",
    )


def is_new() -> Column:
    """Return a predicate for valid, previously unseen orders in ``flag_seen_orders`` output."""
    return col("is_valid") & ~col("is_seen")
