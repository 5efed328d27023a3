"""Export warehouse tables as landing files to replay historical data through ingestion jobs.

Every row is written exactly once, with its values unchanged.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, percentile_approx, replace

from siftmill.functions.base import ColumnLike, all_of, as_column
from siftmill.sources import files
from siftmill.sources.delimited import csv_writer
from siftmill.sources.text import LINE_END
from siftmill.workspace import run_concurrently, scratch_path

DeliveryFn = Callable[[DataFrame, str], None]


def as_csv(df: DataFrame, inbox: str) -> None:
    """Write ``df`` to ``inbox`` as CSV files with headers."""
    csv_writer(df).save(inbox)


def as_lines(df: DataFrame, inbox: str) -> None:
    """Write the ``line`` column to ``inbox`` as text files, one line per row.

    Embedded line feeds would split a row across lines, so they are replaced with carriage returns.
    """
    df.select(replace("line", lit(LINE_END), lit("\r"))).write.text(
        inbox, lineSep=LINE_END
    )


def as_one_csv(df: DataFrame, inbox: str) -> None:
    """Write ``df`` to ``inbox`` as a single CSV file sorted by ``line_no``, dropping that column.

    Range partitions are sorted and written in parallel. Only the final concatenation is serial.
    """
    spark = df.sparkSession
    temp_dir = scratch_path(df.sparkSession, "parts")
    sorted_df = (
        df.repartitionByRange("line_no").sortWithinPartitions("line_no").drop("line_no")
    )
    csv_writer(sorted_df.limit(0)).save(f"{temp_dir}/header")
    csv_writer(sorted_df).options(header=False, maxRecordsPerFile=0).save(
        f"{temp_dir}/rows"
    )
    header, parts = (
        files.list_files(spark, f"{temp_dir}/{name}") for name in ("header", "rows")
    )
    files.concatenate(spark, header + sort_part_files(parts), f"{temp_dir}/whole.csv")
    files.move(spark, f"{temp_dir}/whole.csv", f"{inbox}/part-00000.csv")
    files.delete(spark, temp_dir)


def sort_part_files(uris: Iterable[str]) -> list[str]:
    """Sort the part files of a write by partition number, assuming one file per task."""
    return sorted(uris, key=lambda uri: int(uri.rpartition("/")[2].split("-")[1]))


def as_packs(df: DataFrame, inbox: str) -> None:
    """Write documents to ``inbox`` as Parquet packs, with ``file`` names in ``doc_no`` order."""
    file_name = format_string("%016x", col("doc_no").bitwiseXOR(-(2**63)))
    df.select(file_name.alias("file"), "body").write.parquet(inbox)


def as_bundles(df: DataFrame, inbox: str) -> None:
    """Write documents to ``inbox`` as JSON Lines bundles."""
    df.write.json(inbox)


def land(df: DataFrame, write_fn: DeliveryFn = as_csv) -> str:
    """Write ``df`` to a new inbox in the shared scratch directory and return its path."""
    inbox = scratch_path(df.sparkSession, "inbox")
    write_fn(files.rebalance_small_scan(df), inbox)
    return inbox


def deliver_tables(tables: Sequence[DataFrame]) -> list[str]:
    """Write the tables concurrently as CSV, each to a separate inbox."""
    return run_concurrently(
        tables[0].sparkSession, [partial(land, table) for table in tables]
    )


def deliver_in_chunks(
    df: DataFrame,
    order_col: ColumnLike,
    write_fn: DeliveryFn = as_csv,
    num_chunks: int = 3,
) -> Iterator[str]:
    """Write ``df`` in roughly equal, consecutive ranges of ``order_col``, which must be non-null.

    All chunks are staged first, then each is moved into the inbox as a complete directory. The
    inbox path is yielded after each move so that the caller can process the data incrementally.
    """
    spark = df.sparkSession
    quantiles = [index / num_chunks for index in range(1, num_chunks)]
    splits = (
        df.agg(percentile_approx(order_col, quantiles, 1000)).first()[0]
        if quantiles
        else None
    )
    bounds = [None, *(splits or []), None]
    paths = [scratch_path(spark, "piece") for _ in bounds[1:]]

    def write_chunk(
        path: str, lower_bound: int | None, upper_bound: int | None
    ) -> None:
        conditions = [] if lower_bound is None else [as_column(order_col) > lower_bound]
        conditions += (
            [] if upper_bound is None else [as_column(order_col) <= upper_bound]
        )
        write_fn(files.rebalance_small_scan(df.filter(all_of(conditions))), path)

    run_concurrently(
        spark, [partial(write_chunk, *args) for args in zip(paths, bounds, bounds[1:])]
    )
    inbox = scratch_path(spark, "inbox")
    for index, path in enumerate(paths):
        files.move(spark, path, f"{inbox}/piece-{index:04d}")
        yield inbox
