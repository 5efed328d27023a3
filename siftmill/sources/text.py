"""Readers for raw text logs and JSON documents. Parsing happens downstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from siftmill.operators.joins import lookup_join
from siftmill.operators.ordering import positions_to_row_numbers, with_row_numbers
from siftmill.sources.files import describe_files, file_path, file_position
from siftmill.sources.tables import ORDER_DOCUMENTS

# Split on line feeds only; carriage returns are preserved as part of the line.
LINE_END = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as one ``line`` per row."""
    return spark.read.text(path, lineSep=LINE_END).select(col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add a sequential ``line_no`` across files in file name order."""
    lines_df = read_lines(spark, path).select(file_position().alias("line_no"), "line")
    return positions_to_row_numbers(lines_df, "line_no")


def stream_lines(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream text files as one ``line`` per row."""
    return spark.readStream.options(**options).text(path, lineSep=LINE_END).toDF("line")


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with its full text as ``body`` and ``doc_no`` in file name order."""
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    doc_numbers_df = with_row_numbers(
        describe_files(spark, path).select("file"), ["file"], "doc_no"
    )
    return lookup_join(
        _select_file_and_body(raw_df), doc_numbers_df, ["file"], "inner"
    ).select("doc_no", "body")


def stream_document_files(
    spark: SparkSession, path: str, **options: object
) -> DataFrame:
    """Stream one row per ``file``, with its full text as ``body``."""
    return _select_file_and_body(
        spark.readStream.options(**options).text(path, wholetext=True)
    )


def stream_document_packs(
    spark: SparkSession, path: str, **options: object
) -> DataFrame:
    """Like ``stream_document_files``, but read Parquet with a ``file`` and ``body`` per document.

    This avoids the small files problem: a streaming source lists, logs and tracks every input file.
    """
    packs_df = (
        spark.readStream.options(**options)
        .schema("file STRING, body STRING")
        .parquet(path)
    )
    error_expr = raise_error(
        format_string("%s is not a pack: a row has no file name", file_path())
    )
    return packs_df.select(coalesce("file", error_expr).alias("file"), "body")


def read_document_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines bundles of ``doc_no`` and ``body``, which avoid the small files problem."""
    return _require_bundled(spark.read.json(path, ORDER_DOCUMENTS.ddl, mode="FAILFAST"))


def stream_document_bundles(
    spark: SparkSession, path: str, **options: object
) -> DataFrame:
    """Stream JSON Lines document bundles."""
    reader = spark.readStream.options(**options)
    return _require_bundled(reader.json(path, ORDER_DOCUMENTS.ddl, mode="FAILFAST"))


def _select_file_and_body(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(file_path().alias("file"), col("value").alias("body"))


def _require_bundled(documents_df: DataFrame) -> DataFrame:
    """Fail on a missing ``doc_no``, so a plain document is not read as a bundle row with no body."""
    error_expr = raise_error(
        format_string("%s is not a bundle: a line has no doc_no", file_path())
    )
    return documents_df.select(coalesce("doc_no", error_expr).alias("doc_no"), "body")
