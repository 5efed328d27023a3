"""Read CSV with columns resolved by header name, and write it so special characters round-trip."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_csv,
    instr,
    left,
    length,
    lit,
    raise_error,
    rtrim,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from siftmill.errors import DataError
from siftmill.functions.base import evaluate_once, null_as_false, verbatim
from siftmill.functions.numbers import plain_notation
from siftmill.operators.ordering import positions_to_row_numbers
from siftmill.operators.quality import require_columns
from siftmill.sources import files
from siftmill.sources.tables import Table

# Multiline CSV files are not splittable, so capping file size bounds the work per read task.
ROWS_PER_FILE = 1_000_000

# Spark reads an unquoted empty field as its null marker. Using a sentinel that is not real text
# (two Unicode noncharacters) keeps a quoted empty field as an empty string.
_NULL_MARKER = "\uffff\ufffe"

# The default charToEscapeQuoteEscaping would drop NUL characters inside quoted fields.
_DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# A whitespace-only line is parsed as a record whose first and only field matches this pattern.
BLANK_PATTERN = r"\A[\x00-\x20]+\z"


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options. Quotes inside quoted fields are always escaped by doubling.

    ``multiline`` controls whether fields may contain line breaks, which makes files unsplittable.
    If ``None``, it is detected with an extra scan of the input, regardless of file size.

    ``loose_lines`` allows mixed LF and CRLF line endings in a file and skips whitespace-only
    lines. Disable it if a value can end in a carriage return.

    An unquoted empty field is always null. ``null_tokens`` lists additional strings to treat as
    null, such as ``NA``, or the empty string to match quoted empty fields.
    """

    multiline: bool | None = None
    null_tokens: tuple[str, ...] = ()
    delimiter: str = ","
    loose_lines: bool = True

    @property
    def options(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.delimiter,
            **_DOUBLED_QUOTES,
            **({} if self.multiline is False else {"multiLine": True, "lineSep": "\n"}),
            "nullValue": _NULL_MARKER,
            "enforceSchema": False,
        }

    def value_of(self, text: Column) -> Column:
        """Strip the trailing CR left by CRLF (with ``loose_lines``) and map null tokens to null."""
        if self.loose_lines:
            text = when(text != "\r", rtrim(text, lit("\r")))
        return when(~text.isin(*self.null_tokens), text) if self.null_tokens else text


EMPTY_IS_NULL = Dialect(null_tokens=("",))

# Reads back exactly what ``csv_writer`` wrote.
ROUND_TRIP_DIALECT = Dialect(multiline=True, loose_lines=False)


def cast_strict(text: Column, field: StructField, mandatory: bool = False) -> Column:
    """Cast ``text`` to the field's type. Invalid values fail the job instead of becoming null.

    Unless the field is ``mandatory``, empty strings become null and integers may end in ``.0``,
    which is how many tools write integer columns that contain nulls.
    """
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    message = lit(f"{field.name} is not a valid {field.dataType.simpleString()}:")
    error = raise_error(concat_ws(" ", message, text))
    candidates = [text]
    if isinstance(field.dataType, IntegralType) and not mandatory:
        candidates.append(when(text.endswith(".0"), left(text, length(text) - 2)))
    casts = [candidate.try_cast(field.dataType) for candidate in candidates]
    return coalesce(*casts, error if mandatory else when(text != "", error)).alias(
        field.name
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    table: Table,
    dialect: Dialect = Dialect(),
    mandatory: Collection[str] = (),
    needs_header: bool = False,
) -> DataFrame:
    """Read CSV files that share a header into the schema of ``table``, matching columns by name.

    Extra columns are ignored. A missing required column raises ``MissingColumnsError`` eagerly;
    a file with a different header fails at scan time (``drifting.ingest`` supports such files).
    If the table's arrival column is missing, it is filled with each row's sortable file position.
    Empty input returns an empty DataFrame, or raises ``DataError`` if ``needs_header`` is set.
    """
    header = _read_header(spark, path, dialect)
    if needs_header and not header:
        raise DataError(f"no CSV header at {path}")
    header = header or table.schema.names
    source_names = {table.aliases.get(name, name): name for name in header}
    require_columns(source_names, table.required, table.name)

    if dialect.multiline is None:
        dialect = replace(
            dialect, multiline=not _is_one_record_per_line(spark, path, dialect)
        )
    raw_df = _read_as_strings(spark, path, header, dialect)
    raw_columns = dict(zip(header, map(verbatim, raw_df.columns)))

    def resolve_column(field: StructField) -> Column:
        if field.name in source_names:
            text = dialect.value_of(raw_columns[source_names[field.name]])
            return cast_strict(text, field, field.name in mandatory)
        if field.name == table.arrival:
            return files.file_position().alias(field.name)
        return lit(None).cast(field.dataType).alias(field.name)

    return raw_df.select(*map(resolve_column, table.schema))


def _read_as_strings(
    spark: SparkSession, path: str | list[str], header: list[str], dialect: Dialect
) -> DataFrame:
    """Read every column in ``header`` as a string, validating each file's header."""
    lines = spark.read.text(path, lineSep="\n")
    data_columns = [name for name in header if name not in lines.columns[1:]]
    if dialect.multiline is not False and dialect.loose_lines:
        data_columns[-1] += (
            "\r" if any(line.value.endswith("\r") for line in lines.take(1)) else ""
        )
    schema = text_schema(data_columns + header[len(data_columns) :])
    raw_df = spark.read.options(**dialect.options).csv(path, schema)
    if not dialect.loose_lines:
        return raw_df
    first, *rest = map(verbatim, data_columns)
    is_blank = (
        (first < "!")
        & first.rlike(BLANK_PATTERN)
        & (coalesce(*rest, lit("\r")) == "\r")
    )
    return raw_df.filter(~null_as_false(is_blank))


def _is_one_record_per_line(
    spark: SparkSession, path: str | list[str], dialect: Dialect
) -> bool:
    """Return whether every line is a complete record with closing quotes only at field ends.

    Only then is line-by-line parsing guaranteed to match multiline parsing.
    """
    delimiter = re.escape(dialect.delimiter)
    field_pattern = rf'(?:"(?:[^"\r]|"")*+"|(?!")(?:(?!{delimiter})[^\r])*+)'
    line = col("value")
    is_plain = ~line.contains('"') & instr(line, "\r").isin(0, length(line))
    is_record = is_plain | line.rlike(
        rf"\A{field_pattern}(?:{delimiter}{field_pattern})*+\r?\z"
    )
    return spark.read.text(path, lineSep="\n").filter(~is_record).limit(1).count() == 0


def _read_header(
    spark: SparkSession, path: str | list[str], dialect: Dialect
) -> list[str]:
    """Return one file's header followed by any partition columns, or ``[]`` for empty input."""
    try:
        names = (
            spark.read.options(**replace(dialect, multiline=False).options)
            .csv(path)
            .columns
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []
        if error.getCondition() == "PATH_NOT_FOUND":
            raise DataError(f"no input at {path}") from error
        raise
    return [
        _NULL_MARKER if name == f"_c{index}" else name
        for index, name in enumerate(names)
    ]


def preview_csv(
    spark: SparkSession, path: str, dialect: Dialect = Dialect(), num_rows: int = 5
) -> list[Row]:
    """Read only the first ``num_rows`` records of the first file, as strings."""
    first_file = [
        files.escape_glob_path(uri) for uri in sorted(files.list_files(spark, path))[:1]
    ]
    header = _read_header(spark, first_file, dialect)
    if not header:
        return []
    raw_df = _read_as_strings(spark, first_file, header, dialect)
    values = [dialect.value_of(verbatim(name)) for name in raw_df.columns]
    return raw_df.select(*values).toDF(*header).take(num_rows)


def infer_string_table(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> Table:
    """Infer an all-string ``Table`` from the columns of the CSV files at ``path``."""
    if not (header := _read_header(spark, path, dialect)):
        raise DataError(f"no CSV header at {path}")
    return Table(
        path, text_schema([name for name in header if name != _NULL_MARKER]).toDDL()
    )


def text_schema(names: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def has_file_positions(df: DataFrame, arrival_col: str) -> bool:
    """Return whether ``read_csv`` filled a missing ``arrival_col`` with file positions."""
    return isinstance(df.schema[arrival_col].dataType, StructType)


def with_line_numbers(df: DataFrame, arrival_col: str) -> DataFrame:
    """Convert ``arrival_col`` to 1-based row numbers if it contains file positions."""
    return (
        positions_to_row_numbers(df, arrival_col)
        if has_file_positions(df, arrival_col)
        else df
    )


def parse_records(
    df: DataFrame, csv_col: str, header: Sequence[str], table: Table
) -> DataFrame:
    """Parse a column of CSV records (e.g. message payloads) as ``table``, using ``header``."""
    require_columns(header, table.schema.names, table.name)
    ddl = ", ".join(f"`{name}` STRING" for name in header)
    record = from_csv(csv_col, ddl, {**_DOUBLED_QUOTES, "nullValue": _NULL_MARKER})
    return df.select(evaluate_once(record).alias("record")).select(
        *[cast_strict(col("record")[field.name], field) for field in table.schema]
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV with a header, preserving whitespace and fractional seconds."""
    formatters = {
        "double": plain_notation,
        "timestamp_ntz": lambda ts: ts.cast("string"),
    }
    exprs = {
        c: formatters[dtype](verbatim(c))
        for c, dtype in df.dtypes
        if dtype in formatters
    }
    formatted_df = df.withColumns(exprs)
    return formatted_df.write.format("csv").options(
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
        **_DOUBLED_QUOTES,
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory ``path`` with ``df`` as CSV and return the written data."""
    files.require_replaceable(df.sparkSession, path)
    csv_writer(df).mode("overwrite").save(path)
    return read_written_csv(df.sparkSession, path, df.schema)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back CSV files that this module wrote with ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**ROUND_TRIP_DIALECT.options)
        .csv(path)
        .select(*schema.names)
    )
