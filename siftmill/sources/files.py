"""Utilities for any file system Spark supports: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
)

# Approximate minimum input size per task, since a Parquet row group cannot be split.
_ROW_GROUP_BYTES = 32 * 1024 * 1024

_COPY_BYTES = 1024 * 1024


def rebalance_small_scan(df: DataFrame) -> DataFrame:
    """Rebalance a Parquet scan whose files are too few and too small to use the available cores.

    Call this before work that costs much more per row than a shuffle, such as parsing. Large
    tables are returned unchanged.
    """
    spark, uris = df.sparkSession, df.inputFiles()
    min_tasks = spark.sparkContext.defaultParallelism / 2
    if (
        len(uris) > min_tasks
        or sum(_size(spark, uri) for uri in uris) > min_tasks * _ROW_GROUP_BYTES
    ):
        return df
    return df.hint("rebalance")


def file_position() -> Column:
    """Return a sort key that orders a file scan's rows by file path, then position in the file.

    ``operators.ordering.positions_to_row_numbers`` converts it to a line number.
    """
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    return struct(split.alias("run"), monotonically_increasing_id().alias("row"))


def file_path() -> Column:
    """Return the source file URI of each row in a file scan, in the format of ``list_files``."""
    return col("_metadata.file_path")


def base_name(uri_col: str) -> Column:
    """Extract the decoded file name, without its directory, from the URI in ``uri_col``."""
    return url_decode(replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B")))


def describe_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file``, ``size`` and ``modified`` recursively for ``path``, without opening files."""
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    metadata = listing.select(file_path(), "length", "modificationTime")
    return metadata.toDF("file", "size", "modified")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the URIs of the data files at ``path``."""
    uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    return [uri.replace(":///", ":/", 1) for uri in uris]


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _size(spark: SparkSession, uri: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """List the names of the immediate subdirectories of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return [
        item.getPath().getName()
        for item in fs.listStatus(hadoop_path)
        if item.isDirectory()
    ]


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains something other than previous Spark output.

    This prevents a mistyped output path from overwriting unrelated files.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or exists(spark, f"{path}/_SUCCESS"):
        return
    for entry in fs.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if not name.startswith(("part-", "_temporary", ".part-", ".spark-staging")):
            raise FileExistsError(f"{path} is not replaced, because it holds {name}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)


def concatenate(spark: SparkSession, uris: Iterable[str], target: str) -> None:
    """Concatenate the files at ``uris``, in order, into the new file ``target``."""
    target_fs, target_path = _get_fs_and_path(spark, target)
    out_stream = target_fs.create(target_path, False)
    try:
        for uri in uris:
            source_fs, source_path = _get_fs_and_path(spark, unquote(uri))
            in_stream = source_fs.open(source_path)
            try:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    in_stream, out_stream, _COPY_BYTES
                )
            finally:
                in_stream.close()
    finally:
        out_stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_note(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()
    move(spark, temp_path, path)
