"""Read CSV files with schema drift: columns that are reordered, added or dropped between files.

Spark's reader applies one schema to all files, so files are read positionally, including the
header row, and each task maps a file's columns to the names in its header. This operates on whole
Arrow columns with no per-row work, needs no upfront scan, and supports streaming.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bool_or, lit, nullif, split
from pyspark.sql.streaming import DataStreamReader

from siftmill.errors import DataError, MissingColumnsError
from siftmill.functions.base import concat_flag_names
from siftmill.operators.joins import lookup_join
from siftmill.sources.delimited import (
    BLANK_PATTERN,
    EMPTY_IS_NULL,
    Dialect,
    cast_strict,
    text_schema,
)
from siftmill.sources.files import file_path
from siftmill.sources.tables import Table
from siftmill.workers import map_batches
from siftmill.workspace import materialize_as_table

# Maximum number of columns a file may have beyond the declared ones. Wider files fail the job.
EXTRA_COLUMNS = 16


@dataclass(frozen=True)
class IngestResult:
    """The typed ``rows`` of accepted deliveries, and each delivery's ``missing_columns``.

    Both DataFrames have a ``delivery`` column. ``missing_columns`` is null for accepted deliveries.
    """

    rows: DataFrame
    deliveries: DataFrame


def read_by_header(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: Table,
    dialect: Dialect = Dialect(),
    extra_columns: int = EXTRA_COLUMNS,
    must_be_complete: bool = False,
) -> DataFrame:
    """Read typed records from all files, adding ``file`` and a 1-based, per-file ``record_no``.

    Each file also emits a header row with ``record_no`` 0. If required columns are missing, that
    row lists them in ``missing_columns`` and the file's records are skipped, or the job fails if
    ``must_be_complete`` is set. Each file is read by a single task.
    """
    names = table.schema.names
    required = table.required
    aliases = dict(table.aliases)
    dialect = replace(dialect, multiline=True)
    raw_columns = [f"_{index}" for index in range(len(names) + extra_columns + 1)]

    def project_batch(
        chunk: pa.RecordBatch,
        start: int,
        column_map: dict[str, str],
        missing: str | None = None,
    ) -> pa.RecordBatch:
        nulls = pa.nulls(len(chunk), pa.string())
        return pa.record_batch(
            {
                "file": chunk["file"],
                "record_no": np.arange(start, start + len(chunk), dtype=np.int64),
                "missing_columns": pa.repeat(
                    pa.scalar(missing, pa.string()), len(chunk)
                ),
                **{
                    name: chunk[column_map[name]] if name in column_map else nulls
                    for name in names
                },
            }
        )

    def resolve_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if dialect.loose_lines:
            batches = map(_drop_blank_lines, batches)
        for file, chunks in groupby(
            chain.from_iterable(map(_split_by_file, batches)), lambda b: b["file"][0]
        ):
            first_chunk = next(chunks)
            raw_header = [first_chunk[col][0].as_py() for col in raw_columns]
            if raw_header[-1] is not None:
                raise DataError(f"{file} has more than {len(raw_columns) - 1} columns")
            header = [
                (name or "").strip("\r\N{BYTE ORDER MARK}") for name in raw_header
            ]
            column_map = {
                aliases.get(name, name): col for name, col in zip(header, raw_columns)
            }
            missing = [name for name in required if name not in column_map]
            if missing and must_be_complete:
                raise MissingColumnsError(missing, str(file))
            yield project_batch(first_chunk[:1], 0, {}, ",".join(missing) or None)
            record_no = 1
            for chunk in () if missing else chain([first_chunk[1:]], chunks):
                yield project_batch(chunk, record_no, column_map)
                record_no += len(chunk)

    # With one schema column pruned, Spark pads short records instead of treating them as malformed.
    options = dialect.options | {"header": False}
    raw_df = reader.options(**options).csv(path, text_schema([*raw_columns, "_unread"]))
    records = raw_df.select(file_path().alias("file"), *raw_columns)
    meta_ddl = "file STRING, record_no BIGINT, missing_columns STRING"
    return map_batches(
        records, resolve_columns, f"{meta_ddl}, {text_schema(names).toDDL()}"
    ).select(
        "file",
        "record_no",
        "missing_columns",
        *[
            cast_strict(dialect.value_of(F.col(field.name)), field)
            for field in table.schema
        ],
    )


def read_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: Table,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Return only the data rows of ``read_by_header``. A missing required column fails the job."""
    parsed = read_by_header(reader, path, table, dialect, must_be_complete=True)
    return parsed.filter(F.col("record_no") > 0).drop("missing_columns")


def ingest(
    spark: SparkSession,
    path: str,
    table: Table,
    delivery: Column,
    dialect: Dialect = EMPTY_IS_NULL,
) -> IngestResult:
    """Read every file under ``path`` once, resolving its columns from its own header.

    ``delivery`` is an expression on the ``file`` path column that groups files into deliveries.
    If any file is missing a required column, its entire delivery is rejected.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    parsed = read_by_header(reader, path, table, dialect).withColumn(
        "delivery", delivery
    )
    parsed = materialize_as_table(parsed)
    missing = split("missing_columns", ",")
    missing_flags = {
        name: bool_or(array_contains(missing, name)) for name in table.required
    }
    deliveries = (
        parsed.filter(F.col("record_no") == 0)
        .groupBy("delivery")
        .agg(nullif(concat_flag_names(missing_flags), lit("")).alias("missing_columns"))
    )
    rejected = deliveries.dropna(subset=["missing_columns"]).select("delivery")
    rows = lookup_join(
        parsed.filter(F.col("record_no") > 0), rejected, ["delivery"], "anti", True
    )
    return IngestResult(rows.select("delivery", *table.schema.names), deliveries)


def _drop_blank_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, first, *rest = batch.columns
    is_single_field = pc.equal(pc.coalesce(*rest, "\r"), "\r")
    is_blank = pc.and_(pc.match_substring_regex(first, BLANK_PATTERN), is_single_field)
    return batch.filter(pc.invert(is_blank.fill_null(False)))


def _split_by_file(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split the batch at file boundaries."""
    ends = pc.run_end_encode(batch["file"]).run_ends.to_pylist()
    return [batch[start:end] for start, end in zip([0, *ends], ends)]
