"""Materialize intermediate results so that they survive executor loss.

All results are written to the shared directory set by ``spark.checkpoint.dir``.
"""

import functools
import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from siftmill.session import temporary_settings
from siftmill.sources import files

Result = TypeVar("Result")

_SHARED_FOLDER_LOCK = threading.Lock()
_APPLICATIONS_WITH_LIBRARY: set[str] = set()

# Spark otherwise keeps a finished job's shuffle files until its plan is garbage-collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                checkpoint_dir or Path(_temporary_folder().name).as_uri()
            )
        return sc.getCheckpointDir()


@functools.cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="siftmill-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, for results that are read repeatedly."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the ``metrics`` aggregates during the next action."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_exprs), observation


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the ``metrics`` aggregates in the same pass.

    Metrics are collected in the job's final stage, where Spark counts a retried task only once.
    """
    observed_df, observation = observe_metrics(df, **metrics)
    return materialize(observed_df), observation.get


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to a Parquet table and reading it back.

    Prefer this to ``materialize`` for large results: the table is compressed, supports column
    pruning, and the upstream shuffle files are released. Prefer it in loops too: a checkpoint
    inherits its plan's size estimate, which a self-join squares on every iteration.
    """
    return _write_table(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_as_table``, but delete the table when the context exits."""
    path = scratch_path(df.sparkSession, "table")
    try:
        yield _write_table(df, path)
    finally:
        files.delete(df.sparkSession, path)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors, even where it is not installed."""
    sc = spark.sparkContext
    if sc.applicationId in _APPLICATIONS_WITH_LIBRARY:
        return
    package = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = scratch_path(spark, package.name) + ".zip"
    files.create_note(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _APPLICATIONS_WITH_LIBRARY.add(sc.applicationId)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
