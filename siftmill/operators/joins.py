"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StructField

from siftmill.functions.base import all_of, verbatim
from siftmill.functions.numbers import total
from siftmill.session import get_int_setting
from siftmill.workspace import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.siftmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Minimum row count for a key to be treated as hot.
HOT_ROWS_SETTING = "spark.siftmill.hotRows"
DEFAULT_HOT_ROWS = 100_000

# Keys beyond this limit each hold less than 1/10,000 of the rows and use the shuffle join.
MAX_HOT_KEYS = 10_000


def materialize_sized(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and return it with a flag for whether it is small enough to broadcast.

    The size is measured from the data, not estimated from the query plan.
    """
    materialized_df, metrics = materialize_with_metrics(
        df, size=total(sum(map(_field_size_bytes, df.schema)))
    )
    threshold = get_int_setting(
        df.sparkSession, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
    )
    return materialized_df, metrics["size"] <= threshold


def _field_size_bytes(field: StructField) -> Column:
    fixed_bytes = lit(8).cast("bigint")
    if isinstance(field.dataType, NumericType | BooleanType | DatetimeType):
        return fixed_bytes
    return fixed_bytes + coalesce(
        octet_length(verbatim(field.name).cast("string")), lit(0)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key (left, inner, semi or anti).

    If ``lookup_df`` is small enough, it is broadcast and ``df`` is not shuffled. Otherwise only
    its hot keys are broadcast, and the remaining rows use a shuffle join.
    With ``null_safe``, null keys match each other.

    Measuring ``lookup_df`` materializes it. If it scales with ``df``, use a plain join instead.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup is left, inner, semi or anti, not {how!r}")
    lookup_df, can_broadcast = materialize_sized(lookup_df)
    if can_broadcast:
        return equi_join(df, broadcast(lookup_df), on, how, null_safe)

    hot_hashes = _find_hot_key_hashes(df, on)
    if not hot_hashes:
        return equi_join(df, lookup_df, on, how, null_safe)
    cast_keys = [col(key).try_cast(df.schema[key].dataType) for key in on]
    is_hot = xxhash64(*cast_keys).isin(hot_hashes)
    hot_joined_df = equi_join(
        df.filter(is_hot), broadcast(lookup_df.filter(is_hot)), on, how, null_safe
    )
    return hot_joined_df.unionByName(
        equi_join(df.filter(~is_hot), lookup_df, on, how, null_safe)
    )


def _find_hot_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of hot keys. Hashing keeps the shuffled rows small and handles null keys."""
    threshold = get_int_setting(df.sparkSession, HOT_ROWS_SETTING, DEFAULT_HOT_ROWS)
    hot_key_counts = (
        df.groupBy(xxhash64(*on).alias("hash"))
        .count()
        .filter(col("count") >= threshold)
    )
    return [
        row.hash for row in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, optionally null-safe, keeping the left key columns in position."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def bucketed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from a large lookup table with one row per key. Null keys match.

    A lookup table bucketed by the key is not shuffled. Null-safe equality would force a
    shuffle, so the null key is looked up separately.
    """
    entries = lookup_df.select(key_col, value_col)
    null_key_value = entries.filter(isnull(key_col)).select(value_col).scalar()
    resolved_value = when(isnull(key_col), null_key_value).otherwise(col(value_col))
    return equi_join(df, entries, [key_col], "left").withColumn(
        value_col, resolved_value
    )


def mark_orphans(
    children: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    child_keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_orphan``, which is true if a child's key is null or missing from ``parents``.

    Only distinct keys are shuffled; the orphan keys, usually few, are then joined back. Pass
    precomputed distinct keys as ``child_keys`` to avoid an extra scan of ``children``.
    """
    keys = (
        children.select(*on).distinct()
        if child_keys is None
        else child_keys.select(*on)
    )
    orphan_keys = keys.join(parents.select(*on), list(on), "anti").withColumn(
        "is_orphan", lit(True)
    )
    return lookup_join(children, orphan_keys, on, null_safe=True).fillna(
        {"is_orphan": False}
    )


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_old", "_new"),
) -> DataFrame:
    """Return the null-safe full outer join of two DataFrames with unique keys.

    Non-key columns get their side's suffix. ``origin`` is ``left_only``, ``right_only`` or
    ``both``, depending on which sides contain the row, even if all of its values are null.
    """
    suffixed_dfs, value_cols = [], []
    for df, suffix in zip((left, right), suffixes):
        value_cols += [name + suffix for name in df.columns if name not in on]
        flagged_df = df.withColumn("_present", lit(True))
        suffixed_dfs.append(
            flagged_df.toDF(*[name + suffix for name in flagged_df.columns])
        )
    left_suffix, right_suffix = suffixes
    condition = all_of(
        col(key + left_suffix).eqNullSafe(col(key + right_suffix)) for key in on
    )
    origin = (
        when(col("_present" + right_suffix).isNull(), "left_only")
        .when(col("_present" + left_suffix).isNull(), "right_only")
        .otherwise("both")
    )
    key_cols = [
        coalesce(key + left_suffix, key + right_suffix).alias(key) for key in on
    ]
    return (
        suffixed_dfs[0]
        .join(suffixed_dfs[1], condition, "full")
        .select(*key_cols, origin.alias("origin"), *value_cols)
    )
