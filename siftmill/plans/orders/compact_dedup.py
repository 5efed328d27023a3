"""Dropping resent orders with a few bytes of memory per id instead of the ids themselves.

The memory is a series of Bloom filters. It never lets an id through twice, and wrongly drops
about 2 in 10,000 new orders for each full filter. Filters grow fourfold, so there are few.
"""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siftmill.operators.bloom import BLOCK_SCHEMA, BloomFilter
from siftmill.operators.dedup import keep_first
from siftmill.plans.dates import load_by_date
from siftmill.plans.orders.cleaning import valid_rows
from siftmill.plans.results import JobResult, finish
from siftmill.sources.store import Commit, Store, StoredTable
from siftmill.sources.tables import ORDER_FEED
from siftmill.workspace import run_concurrently

FILTER_GROWTH_FACTOR = 4

DEDUPLICATED_ORDERS = StoredTable(
    "kept_orders",
    ORDER_FEED.ddl.replace("order_date STRING", "order_date TIMESTAMP_NTZ"),
)
DAILY_COUNTS = StoredTable(
    "day_counts", "feed_date DATE, valid_rows BIGINT, kept_rows BIGINT"
)


def get_bloom_filter_table(number: int) -> StoredTable:
    """Where the ``number``-th filter of the memory is stored."""
    return StoredTable(f"seen_filter_{number}", BLOCK_SCHEMA)


def run(feed: DataFrame, state: str, through: datetime.date | None = None) -> JobResult:
    """Store the valid orders of each new date whose id the memory does not know, and count them."""
    store = Store(feed.sparkSession, state)
    figures = load_by_date(feed, "feed_date", store, _load_date, through)
    dropped = col("valid_rows") - col("kept_rows")
    outputs = {
        "kept_orders": store.read(DEDUPLICATED_ORDERS),
        "day_counts": store.read(DAILY_COUNTS).withColumn("dropped_rows", dropped),
    }
    return finish("compact de-duplication", outputs, **figures)


def _load_date(rows: DataFrame, date: datetime.date, commit: Commit) -> None:
    valid = valid_rows(rows)
    incoming = valid.count()
    commit.note["filters"] = _reserve_filter_capacity(
        commit.note.get("filters", []), incoming
    )
    *full, current = [
        BloomFilter(
            "order_id",
            sized["capacity"],
            commit.store.read(get_bloom_filter_table(number)),
        )
        for number, sized in enumerate(commit.note["filters"])
    ]
    orders = keep_first(valid, ["order_id"], ["line_no"])
    for memory in (*full, current):
        orders = memory.unknown(orders)
    kept = commit.add(DEDUPLICATED_ORDERS, orders)
    counts = {
        "feed_date": date.isoformat(),
        "valid_rows": incoming,
        "kept_rows": kept.count(),
    }
    writes = [
        partial(
            commit.replace, get_bloom_filter_table(len(full)), current.blocks_with(kept)
        ),
        partial(commit.add_row, DAILY_COUNTS, **counts),
    ]
    run_concurrently(rows.sparkSession, writes)


def _reserve_filter_capacity(filters: list[dict], incoming: int) -> list[dict]:
    """Book ``incoming`` ids on the last filter, or on a larger new one if they do not fit."""
    *full, last = filters or [{"capacity": incoming * FILTER_GROWTH_FACTOR, "load": 0}]
    if last["load"] + incoming <= last["capacity"]:
        return [*full, {**last, "load": last["load"] + incoming}]
    return [
        *filters,
        {
            "capacity": max(incoming, last["capacity"]) * FILTER_GROWTH_FACTOR,
            "load": incoming,
        },
    ]
