"""Change data capture (CDC): diff keyed snapshots and apply change logs."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    inline,
    lag,
    lead,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from siftmill.functions.base import any_of, null_as_false, concat_flag_names
from siftmill.functions.text import recode
from siftmill.functions.times import date_array, is_in_dates
from siftmill.operators.dedup import keep_last
from siftmill.operators.joins import equi_join, materialize_sized, full_outer_join
from siftmill.operators.reshape import union_by_name

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
UNCHANGED = "UNCHANGED"

# Shown in change reports when no column changed.
EMPTY_PLACEHOLDER = "-"
CHANGE_DETAILS = {
    INSERT: "New record",
    DELETE: "Deleted record",
    UNCHANGED: EMPTY_PLACEHOLDER,
}


@dataclass(frozen=True)
class SnapshotComparator:
    """Compares the ``values`` columns of snapshots with unique ``keys``, using null-safe equality.

    A *diff* has the keys, each value as ``<name>_old`` and ``<name>_new``, and ``change_type``.
    """

    keys: Sequence[str]
    values: Sequence[str]

    def diff(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return a diff with one row per key found in either snapshot."""
        columns = [*self.keys, *self.values]
        return self._classified(
            full_outer_join(old_df.select(*columns), new_df.select(*columns), self.keys)
        )

    def diff_series(
        self, history_df: DataFrame, date_col: str, dates: Sequence[datetime.date]
    ) -> DataFrame:
        """Diff each snapshot in the ascending ``dates`` against the prior one, ``previous_date``.

        All pairs share one scan and one shuffle. Each key has one row per date, so there is no skew.
        """
        window = Window.partitionBy(*self.keys).orderBy("_step")
        date_index, row = col("_step"), col("_row")
        in_previous = lag(date_index).over(window) == date_index - 1
        windowed_df = (
            _with_date_index(history_df, date_col, dates)
            .select(*self.keys, date_index, struct(*self.values).alias("_row"))
            .withColumn("_before", when(in_previous, lag(row).over(window)))
            .withColumn(
                "_stays", null_as_false(lead(date_index).over(window) == date_index + 1)
            )
        )

        def build_pair(index: Column, old: Column, new: Column) -> Column:
            return struct(index.alias("_step"), old.alias("_old"), new.alias("_new"))

        # Pair each row with its predecessor, and emit a delete if the next snapshot lacks its key.
        current_pair = build_pair(date_index, col("_before"), row)
        delete_pair = when(~col("_stays"), build_pair(date_index + 1, row, lit(None)))
        pairs_df = windowed_df.select(
            *self.keys, inline(array(current_pair, delete_pair))
        )
        flattened_df = pairs_df.filter(date_index.between(1, len(dates) - 1)).select(
            "*",
            _date_at_index(date_index, dates).alias(date_col),
            _date_at_index(date_index - 1, dates).alias("previous_date"),
            *[
                col(side)[v].alias(v + side)
                for side in ("_old", "_new")
                for v in self.values
            ],
        )
        change_type = self._change_type(
            col("_old").isNotNull(), col("_new").isNotNull()
        )
        return flattened_df.withColumn("change_type", change_type).drop(
            "_step", "_old", "_new"
        )

    def diff_by_fingerprint(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return a diff of changed rows only, with ``old_fingerprint`` and ``new_fingerprint``.

        Only keys and fingerprints are shuffled to find the changed keys. A semi join then
        fetches the values for those keys.
        """
        fingerprint = row_hash(self.values).alias("_mark")
        hashes_df = full_outer_join(
            *[df.select(*self.keys, fingerprint) for df in (old_df, new_df)], self.keys
        )
        changed_keys_df, can_broadcast = materialize_sized(
            hashes_df.filter(differs("_mark")).select(*self.keys)
        )
        lookup_df = broadcast(changed_keys_df) if can_broadcast else changed_keys_df
        changed_dfs = [
            equi_join(df, lookup_df, self.keys, "semi", True).select(
                *self.keys, *self.values, fingerprint
            )
            for df in (old_df, new_df)
        ]
        renames = {"_mark_old": "old_fingerprint", "_mark_new": "new_fingerprint"}
        return self._classified(
            full_outer_join(*changed_dfs, self.keys)
        ).withColumnsRenamed(renames)

    def versions(
        self, history_df: DataFrame, date_col: str, dates: Sequence[datetime.date]
    ) -> DataFrame:
        """Build SCD Type 2 history: one row per key and run of consecutive unchanged snapshots.

        ``valid_from`` is the run's first date; ``valid_to`` is the next of ``dates`` after its last.
        """
        window = Window.partitionBy(*self.keys).orderBy("_step")
        date_index = col("_step")
        row = struct(*self.values)
        is_unchanged = (lag(date_index).over(window) == date_index - 1) & (
            lag(row).over(window) == row
        )
        return (
            _with_date_index(history_df, date_col, dates)
            .withColumn("_starts", ~null_as_false(is_unchanged))
            .withColumn("version_no", count_if("_starts").over(window).cast("int"))
            .groupBy(*self.keys, "version_no", *self.values)
            .agg(
                F.min(date_col).alias("valid_from"),
                _date_at_index(F.max(date_index) + 1, dates).alias("valid_to"),
            )
            .withColumn("is_current", col("valid_to").isNull())
            .select(
                *self.keys,
                "version_no",
                "valid_from",
                "valid_to",
                "is_current",
                *self.values,
            )
        )

    def changed_columns(self) -> Column:
        """Return a diff row's changed column names, comma-separated, or null if not an update."""
        names = concat_flag_names({value: differs(value) for value in self.values})
        return when(col("change_type") == UPDATE, names)

    def report(self, diff_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Format a diff as a readable report, with ``column:old→new`` for each updated column."""

        def format_value(name: str) -> Column:
            return coalesce(col(name).cast("string"), lit("null"))

        def format_change(value: str) -> Column:
            parts = (
                lit(f"{value}:"),
                format_value(f"{value}_old"),
                lit("→"),
                format_value(f"{value}_new"),
            )
            return when(differs(value), concat(*parts))

        changes = concat_ws(", ", *map(format_change, self.values))
        details = when(col("change_type") == UPDATE, changes)
        return diff_df.select(
            *self.keys,
            "change_type",
            coalesce(self.changed_columns(), lit(EMPTY_PLACEHOLDER)).alias(
                "changed_columns"
            ),
            details.otherwise(recode("change_type", CHANGE_DETAILS)).alias("details"),
            *passthrough_cols,
        )

    def change_rows(self, diff_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Convert a diff to a change log with the after-image of each insert, update or delete."""
        new_values = [col(f"{value}_new").alias(value) for value in self.values]
        changed_df = diff_df.filter(col("change_type") != UNCHANGED)
        return changed_df.select(
            *self.keys, *new_values, "change_type", *passthrough_cols
        )

    def _classified(self, joined_df: DataFrame) -> DataFrame:
        origin = col("origin")
        change_type = self._change_type(origin != "right_only", origin != "left_only")
        return joined_df.withColumn("change_type", change_type).drop("origin")

    def _change_type(self, in_old: Column, in_new: Column) -> Column:
        return (
            when(~in_old, INSERT)
            .when(~in_new, DELETE)
            .when(any_of(map(differs, self.values)), UPDATE)
            .otherwise(UNCHANGED)
        )


def differs(value: str) -> Column:
    """Return whether the old and new ``value`` in a diff differ, using a null-safe comparison."""
    return ~col(f"{value}_old").eqNullSafe(col(f"{value}_new"))


def filter_updates(diff_df: DataFrame, value: str) -> DataFrame:
    """Filter a diff to the updates in which the ``value`` column changed."""
    return diff_df.filter((col("change_type") == UPDATE) & differs(value))


def count_changes(diff_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows in each snapshot and the changes of each type."""
    change_type = col("change_type")
    return diff_df.groupBy(*by).agg(
        count_if(change_type != INSERT).alias("previous_count"),
        count_if(change_type != DELETE).alias("current_count"),
        *[
            count_if(change_type == kind).alias(f"{kind.lower()}_count")
            for kind in (INSERT, UPDATE, DELETE, UNCHANGED)
        ],
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hash of ``columns`` as a 64-character hex string.

    Values are length-prefixed, so nulls, empty strings and text shifted into an adjacent
    column all hash differently.
    """
    strings = [col(name).cast("string") for name in columns]
    length_prefixed = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in strings
    ]
    return sha2(concat(*length_prefixed), 256)


def apply_change_log(
    base_df: DataFrame,
    log_df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    action_col: str,
) -> DataFrame:
    """Apply a change log to ``base_df``, keeping each row's latest ``sequence_col`` value.

    Log records are full after-images, so only the latest per key matters: ``DELETE`` removes
    the key and any other action upserts it. Duplicate deliveries have no effect.
    """
    return drop_deleted(
        keep_last(union_by_name([base_df, log_df]), keys, [sequence_col]), action_col
    ).drop(action_col)


def drop_deleted(latest_df: DataFrame, action_col: str) -> DataFrame:
    """Drop the rows whose latest action is a delete."""
    return latest_df.filter(~col(action_col).eqNullSafe(DELETE))


def _date_at_index(index: Column, dates: Sequence[datetime.date]) -> Column:
    return get(date_array(dates), index)


def _with_date_index(
    history_df: DataFrame, date_col: str, dates: Sequence[datetime.date]
) -> DataFrame:
    """Filter to ``dates`` and add ``_step``, the zero-based index of each row's date in them."""
    date_index = (array_position(date_array(dates), col(date_col)) - 1).cast("int")
    return history_df.filter(is_in_dates(date_col, dates)).withColumn(
        "_step", date_index
    )
