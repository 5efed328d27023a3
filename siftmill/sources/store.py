"""State storage for incremental jobs: Parquet tables with atomic multi-table commits.

A load writes its rows to new folders and then creates a small commit record listing the active
folders. Nothing is modified in place, so a load that fails at any point leaves the previous
snapshot readable and is safe to retry. The listed folders are plain Parquet and contain exactly
the table's rows. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from siftmill.session import get_int_setting
from siftmill.sources import files
from siftmill.sources.bucketed import read_bucketed, write_bucketed
from siftmill.sources.tables import empty_table
from siftmill.workspace import materialize_with_metrics

# The bucket count is fixed at a store's first commit and defaults to the number of cores.
BUCKETS_SETTING = "spark.siftmill.storeBuckets"

# Maximum number of 64-bit key hashes an upsert broadcasts before falling back to a shuffle.
MAX_BROADCAST_KEYS = 2**20


@dataclass(frozen=True)
class StoredTable:
    """Definition of a table in a store.

    ``merge`` reduces existing and new rows to one per key, e.g. by keeping the latest or summing.
    ``partition`` is a non-null numeric or date SQL expression that must be constant for each key;
    an upsert rewrites only the affected partitions. If ``key`` names the key column, an upsert
    copies rows with unaffected keys without shuffling them. An append-only table can be bucketed
    by its lookup key.
    """

    name: str
    ddl: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition: str | None = None
    bucketed_by: str | None = None
    key: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to the declared types."""
        return df.select(
            *[col(column.name).cast(column.dataType) for column in self.schema]
        )


def hash_partition_expr(key: str, num_partitions: int = 16) -> str:
    """Return a hash ``partition`` expression for tables whose updates are not clustered by date."""
    return f"pmod(hash({key}), {num_partitions})"


class Store:
    """The tables and progress metadata at ``path``, as of the latest commit when opened.

    Folders written by this instance are deleted once they are unreferenced for two consecutive
    commits, giving readers of the previous snapshot time to finish. Nothing else is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = self._latest_version()
        self._record = self._read_record()
        self._own_folders: set[str] = set()

    @property
    def progress(self) -> dict[str, Any]:
        """The latest value of each commit metadata key; empty for a new store."""
        return self._record["note"]

    @property
    def buckets(self) -> int:
        return self._record["buckets"]

    def read(self, table: StoredTable) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if it was never written."""
        return self.read_folders(
            table, self._record["tables"].get(table.name, {}).values()
        )

    def read_folders(self, table: StoredTable, folders: Iterable[str]) -> DataFrame:
        """Read the given folders of a table."""
        table_path, folders = f"{self.path}/{table.name}", list(folders)
        if not folders:
            return empty_table(self.spark, table.ddl)
        if key := table.bucketed_by:
            return read_bucketed(
                self.spark, table_path, folders, table.ddl, key, self.buckets
            )
        return self.spark.read.schema(table.ddl).parquet(
            *[f"{table_path}/{name}" for name in folders]
        )

    def aligned_with(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, so a join shuffles only ``df``."""
        return df.repartition(self.buckets, table.bucketed_by)

    def live_folders(self, table: StoredTable) -> list[str]:
        """Return the table's active folder paths. Others can be expired once they have no readers."""
        folders = self._record["tables"].get(table.name, {}).values()
        return [f"{self.path}/{table.name}/{folder}" for folder in folders]

    @contextmanager
    def commit(self, **metadata: Any) -> Iterator["Commit"]:
        """Open a transaction that commits atomically if the block exits without an error."""
        previous = self._record
        pending = Commit(self, dict(previous["tables"]), previous["note"] | metadata)
        yield pending
        record = previous | {"note": pending.note, "tables": pending.folders}
        files.create_note(
            self.spark, self._record_path(self.version + 1), json.dumps(record)
        )
        self.version, self._record = self.version + 1, record
        self._own_folders |= pending.written
        self._expire_own_folders(previous, record)

    def _expire_own_folders(self, *retained_records: dict) -> None:
        referenced = {
            f"{table}/{name}"
            for record in retained_records
            for table, folders in record["tables"].items()
            for folder in folders.values()
            for name in (folder, folder.partition("/")[0])
        }
        for folder in self._own_folders - referenced:
            files.delete(self.spark, f"{self.path}/{folder}")
        self._own_folders &= referenced

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _read_record(self) -> dict:
        if self.version:
            return json.loads(
                files.read_text_file(self.spark, self._record_path(self.version))
            )
        num_cores = self.spark.sparkContext.defaultParallelism
        num_buckets = get_int_setting(self.spark, BUCKETS_SETTING, num_cores)
        return {"note": {}, "tables": {}, "buckets": num_buckets}

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the commit log.
        """
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._record_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


@dataclass
class Commit:
    """Pending changes of one load. ``note`` holds metadata that can be updated until commit."""

    store: Store
    folders: dict[str, dict[str, str]]
    note: dict[str, Any]
    written: set[str] = field(default_factory=set)

    def add(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        folder = self._new_folder(table)
        df = table.conform(df)
        if table.bucketed_by:
            write_bucketed(
                df, self._path(table, folder), table.bucketed_by, self.store.buckets
            )
        else:
            df.write.parquet(self._path(table, folder))
        self.folders[table.name] = self.folders.get(table.name, {}) | {folder: folder}
        return self.store.spark.read.schema(table.ddl).parquet(
            self._path(table, folder)
        )

    def add_row(self, table: StoredTable, **values: Any) -> None:
        """Append a single row, such as a load summary."""
        literals = {name: lit(value) for name, value in values.items()}
        self.add(table, self.store.spark.range(0, 1, 1, 1).withColumns(literals))

    def replace(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self.folders[table.name] = {}
        return self.add(table, df)

    def rewrite_with(self, table: StoredTable, updates_df: DataFrame) -> DataFrame:
        """Merge ``updates_df`` into a summary table with a full rewrite and return all its rows."""
        existing_df = self.store.read_folders(
            table, self.folders.get(table.name, {}).values()
        )
        return self.replace(table, self._merged(table, existing_df, updates_df))

    def upsert(self, table: StoredTable, updates_df: DataFrame) -> DataFrame:
        """Merge ``updates_df`` into the affected partitions and return the checkpointed updates."""
        partition_col = expr(table.partition).cast("string")
        folders = dict(self.folders.get(table.name, {}))
        in_existing_partition = partition_col.isin(list(folders))
        updates_df, metrics = materialize_with_metrics(
            table.conform(updates_df),
            touched=collect_set(partition_col),
            candidates=count_if(in_existing_partition),
        )
        if not metrics["touched"]:
            return updates_df
        replaced_folders = [
            folders.pop(part) for part in metrics["touched"] if part in folders
        ]
        existing_df = self.store.read_folders(table, replaced_folders)
        new_folder = self._new_folder(table)
        if table.key and 0 < metrics["candidates"] <= MAX_BROADCAST_KEYS:
            matched_df, unmatched_df = _split_by_keys(
                existing_df, updates_df.filter(in_existing_partition), table.key
            )
            merged_df = self._merged(table, matched_df, updates_df).unionByName(
                unmatched_df
            )
        else:
            merged_df = self._merged(table, existing_df, updates_df)
        merged_df.withColumn("part", partition_col).write.parquet(
            self._path(table, new_folder), partitionBy="part", compression="zstd"
        )
        for name in files.list_folders(self.store.spark, self._path(table, new_folder)):
            folders[name.removeprefix("part=")] = f"{new_folder}/{name}"
            self.written.add(f"{table.name}/{new_folder}/{name}")
        self.folders[table.name] = folders
        return updates_df

    def _merged(
        self, table: StoredTable, existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        return table.conform(
            table.merge(existing_df.unionByName(table.conform(updates_df)))
        )

    def _new_folder(self, table: StoredTable) -> str:
        folder = f"{self.store.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        self.written.add(f"{table.name}/{folder}")
        return folder

    def _path(self, table: StoredTable, folder: str) -> str:
        return f"{self.store.path}/{table.name}/{folder}"


def _split_by_keys(
    existing_df: DataFrame, updates_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing_df`` into rows with and without a matching key hash in ``updates_df``.

    Matching is null-safe. Hash collisions are harmless because matched rows go through the merge,
    which compares the actual keys.
    """
    key_hashes_df = broadcast(updates_df.select(xxhash64(key).alias("_key_hash")))
    join_condition = xxhash64(key) == col("_key_hash")
    return existing_df.join(key_hashes_df, join_condition, "semi"), existing_df.join(
        key_hashes_df, join_condition, "anti"
    )
