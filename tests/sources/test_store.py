from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from siftmill.operators.dedup import mark_seen
from siftmill.sources.store import Store, StoredTable
from tests.comparing import executed_plans, rows, shuffled_columns

DDL = "key STRING, n BIGINT"
LOG = StoredTable("log", DDL)
KEYS = StoredTable("keys", "key STRING", bucketed_by="key")
SUMS = StoredTable(
    "sums",
    DDL,
    lambda df: df.groupBy("key").agg(F.sum("n").alias("n")).filter("n != 0"),
    partition="length(key)",
)


def test_new_store_returns_empty_tables_with_schema(spark, tmp_path):
    store = Store(spark, str(tmp_path / "new"))
    assert store.read(SUMS).dtypes == [("key", "string"), ("n", "bigint")]
    assert (rows(store.read(SUMS)), store.progress) == ([], {})


def test_multi_table_commit_is_atomic(spark, frame, tmp_path):
    store = Store(spark, str(tmp_path))
    df = frame(DDL, [("a", 1)])
    with store.commit(items=["first"]) as commit:
        commit.add(LOG, df)
        commit.rewrite_with(SUMS, df)
    with pytest.raises(InterruptedError), store.commit(items=["second"]) as commit:
        commit.add(LOG, df)
        commit.rewrite_with(SUMS, df)
        raise InterruptedError
    for reader in (store, Store(spark, str(tmp_path))):
        assert rows(reader.read(LOG)) == rows(reader.read(SUMS)) == [("a", 1)]
        assert reader.progress == {"items": ["first"]}


def test_upsert_rewrites_only_affected_partitions(spark, frame, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        commit.upsert(SUMS, frame(DDL, [("a", 1), ("b", 1), ("cc", 1), ("ddd", 1)]))
    paths_before = set(store.live_folders(SUMS))
    with store.commit() as commit:
        commit.upsert(SUMS, frame(DDL, [("a", 5), ("ddd", -1)]))
    paths_after = store.live_folders(SUMS)
    assert rows(spark.read.parquet(*paths_after)) == [("a", 6), ("b", 1), ("cc", 1)]
    assert [
        path.rpartition("/")[2] for path in paths_after if path in paths_before
    ] == ["part=2"]


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_keyed_upsert_merges_null_duplicate_and_new_keys(
    spark, frame, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("siftmill.sources.store.MAX_BROADCAST_KEYS", limit)
    store = Store(spark, str(tmp_path))
    table = replace(SUMS, partition="coalesce(length(key), 1)", key="key")
    for batch in (
        [("a", 1), ("b", 1), (None, 1), ("cc", 1)],
        [("a", 2), ("a", 3), ("d", 1), ("cc", -1), ("eee", 1)],
        [(None, 4)],
    ):
        with store.commit() as commit:
            commit.upsert(table, frame(DDL, batch))
    assert rows(store.read(table)) == [
        (None, 5),
        ("a", 6),
        ("b", 1),
        ("d", 1),
        ("eee", 1),
    ]
    assert len(store.live_folders(table)) == 2


def test_run_expires_only_its_own_superseded_versions(spark, frame, tmp_path):
    def increment_sum(store: Store):
        with store.commit() as commit:
            return commit.rewrite_with(SUMS, frame(DDL, [("a", 1)]))

    increment_sum(Store(spark, str(tmp_path)))
    store = Store(spark, str(tmp_path))
    *_, previous_df, latest_df = [increment_sum(store) for _ in range(4)]
    assert (rows(previous_df), rows(latest_df)) == ([("a", 4)], [("a", 5)])
    assert sorted(
        int(version_dir.name[:10]) for version_dir in (tmp_path / "sums").iterdir()
    ) == [1, 4, 5]


def test_bucketed_history_table_is_not_shuffled(spark, frame, tmp_path, as_if_large):
    store = Store(spark, str(tmp_path / "it's stored"))
    for keys in (["a", None], ["b", "c"]):
        with store.commit() as commit:
            commit.add(KEYS, frame(KEYS.ddl, [(key,) for key in keys]))
    batch_df = store.aligned_with(
        KEYS, frame(DDL, [(None, 0), ("a", 1), ("c", 2), ("d", 3)])
    )
    flagged_df = mark_seen(batch_df, store.read(KEYS), "key")
    with executed_plans(spark) as plans:
        assert [row[2] for row in rows(flagged_df)] == [True, True, True, False]
    assert shuffled_columns(plans[0]) == [["key", "n"]]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.commit(by="first"):
        pass
    with pytest.raises(FileExistsError), second_writer.commit(by="second"):
        pass
    assert Store(spark, str(tmp_path)).progress == {"by": "first"}
