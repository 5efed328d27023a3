"""Split a large input into consecutive chunks that can be loaded and committed one at a time."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    format_string,
    isnull,
    lit,
    xxhash64,
)

from siftmill.functions.numbers import wide_sum
from siftmill.sources import files
from siftmill.workspace import scratch_path


def split_into_chunks(
    df: DataFrame, row_number: Column, chunk_size: int
) -> Iterator[DataFrame]:
    """Yield chunks of ``df`` by ``row_number`` range, starting with 1 to ``chunk_size``.

    The input is scanned once, in parallel, and written to one partition directory per chunk, so
    loading a chunk reads only its own files. Empty chunks are skipped.
    """
    if chunk_size < 1:
        raise ValueError(f"a piece has at least one row, not {chunk_size}")
    spark = df.sparkSession
    path = scratch_path(df.sparkSession, "pieces")
    chunk_id = format_string(
        "%019d", call_function("div", row_number - 1, lit(chunk_size))
    )
    df.withColumn("piece", chunk_id).write.parquet(path, partitionBy="piece")
    for folder in sorted(files.list_folders(spark, path)):
        yield spark.read.schema(df.schema).parquet(f"{path}/{folder}")


def content_digest(position: Column, columns: Sequence[str]) -> Column:
    """Return an aggregate checksum string that is sensitive to both values and row positions."""
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return wide_sum(xxhash64(position, *hash_inputs)).cast("string")
