"""Read and write bucketed Parquet directories, which need no shuffle to join on the bucket key.

Spark stores bucketing metadata only in the catalog, so the directories are registered as an
external table just long enough to plan the write or scan.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from siftmill.sources.files import qualify_path


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one file per bucket to the new directory ``path``."""
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(df.sparkSession, path)
        )


def read_bucketed(
    spark: SparkSession,
    base_dir: str,
    subdirs: Sequence[str],
    ddl: str,
    key: str,
    num_buckets: int,
) -> DataFrame:
    """Read ``subdirs`` of ``base_dir``. All must have been written with ``num_buckets`` buckets."""
    location = f"{qualify_path(spark, base_dir)}/{{{','.join(subdirs)}}}".replace(
        "'", r"\'"
    )
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"siftmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
