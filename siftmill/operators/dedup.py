"""Deduplication operators. Each task deduplicates its partition before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, lit, min_by, struct

from siftmill.functions.base import ColumnLike, as_column
from siftmill.operators.joins import bucketed_lookup_join


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_col``.

    Spark plans a filtered row number as a partial ``WindowGroupLimit`` before the shuffle, so a
    hot key shuffles at most ``n`` rows per task, and unused columns are still pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep the first row per key in the given order. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep the entire last row per key in the given order, including any null values."""
    return keep_first(df, keys, [as_column(column).desc() for column in order_by])


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row per key, with the key's row count in ``copies``."""
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    return (
        df.groupBy(*keys)
        .agg(
            min_by(struct(*columns), sort_key).alias("_first"),
            count("*").alias("copies"),
        )
        .select(*keys, "_first.*", "copies")
    )


def drop_non_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs exactly once, dropping all rows of a duplicated key."""
    values = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(any_value(values).alias("_only"), count("*").alias("_copies"))
        .filter(col("_copies") == 1)
        .select(*keys, "_only.*")
        .select(*df.columns)
    )


def mark_seen(batch_df: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Add an ``is_seen`` flag for keys present in ``history_df``, which must have unique keys."""
    seen_df = history_df.withColumn("is_seen", lit(True))
    return bucketed_lookup_join(batch_df, seen_df, key, "is_seen").fillna(
        {"is_seen": False}
    )
