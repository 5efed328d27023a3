from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count

from siftmill import workspace
from tests.builders import write_text
from tests.comparing import rows


def session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session_without_checkpoints("yarn", None))


def test_uses_configured_checkpoint_dir():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    workspace.shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_local_session_defaults_to_temp_checkpoint_dir():
    session = session_without_checkpoints("local[2]", None)
    workspace.shared_folder(session)
    assert session.sparkContext.setCheckpointDir.call_args.args[0].startswith("file:")


def test_materialized_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    source_df = spark.read.text(write_text(tmp_path / "lines.txt", "a\nb\n"))
    materialized_df, metrics = workspace.materialize_with_metrics(
        source_df, lines=count("*")
    )
    write_text(tmp_path / "lines.txt", "x\ny\n")
    assert metrics == {"lines": 2}
    assert rows(materialized_df) == [("a",), ("b",)]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, [spark.range(n).count for n in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
