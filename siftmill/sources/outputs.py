"""Write job results idempotently: a rerun overwrites its previous output."""

import datetime
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count

from siftmill.sources.delimited import csv_writer, read_written_csv, write_csv
from siftmill.sources.files import require_replaceable
from siftmill.workspace import (
    materialize_with_metrics,
    observe_metrics,
    run_concurrently,
)

Writer = Callable[[DataFrame, str], DataFrame]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the written data."""
    require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(
    results: Mapping[str, DataFrame], output_dir: str, write_fn: Writer = write_csv
) -> dict[str, DataFrame]:
    """Write the results concurrently to ``<output_dir>/<name>`` and return the written data."""
    spark = next(iter(results.values())).sparkSession
    writes = [
        partial(write_fn, df, f"{output_dir}/{name}") for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, writes)))


def publish_with_counts(
    results: Mapping[str, DataFrame], output_dir: str, write_fn: Writer = write_csv
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Like ``publish``, but also return row counts observed during the write as ``<name>_rows``."""
    observed_dfs, observations = {}, {}
    for name, df in results.items():
        observed_dfs[name], observations[name] = observe_metrics(df, rows=count("*"))
    outputs = publish(observed_dfs, output_dir, write_fn)
    return outputs, {
        f"{name}_rows": obs.get["rows"] for name, obs in observations.items()
    }


def register_tables(
    tables: Mapping[str, DataFrame], output_dir: str, database: str
) -> None:
    """Register published Parquet tables in the catalog as ``<database>.<name>``.

    They are registered as views over their directories, so no catalog operation can delete data.
    """
    for name, table in tables.items():
        location = f"{output_dir}/{name}".replace("`", "``")
        ddl = f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{location}`"
        table.sparkSession.sql(ddl)


def date_partition_path(path: str, date_col: str, date: datetime.date) -> str:
    """Return the partition directory for ``date`` in an output partitioned by ``date_col``."""
    return f"{path}/{date_col}={date.isoformat()}"


def overwrite_date_partitions(
    df: DataFrame, path: str, date_col: str, even_if_empty: Sequence[datetime.date] = ()
) -> DataFrame:
    """Overwrite only the CSV date partitions present in ``df`` and return the full dataset.

    Dates in ``even_if_empty`` that have no rows are overwritten with a header-only file, so that
    no stale data remains from a previous run.
    """
    if even_if_empty:
        df, metrics = materialize_with_metrics(
            df, dates=collect_set(col(date_col).cast("string"))
        )
        for date in even_if_empty:
            if date.isoformat() not in metrics["dates"]:
                write_csv(
                    df.drop(date_col).limit(0),
                    date_partition_path(path, date_col, date),
                )
    writer = (
        csv_writer(df).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(date_col).save(path)
    return read_written_csv(df.sparkSession, path, df.schema)
