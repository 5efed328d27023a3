"""Run ad hoc SQL queries directly on files, catalog tables and DataFrames."""

import re
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from siftmill.errors import DataError
from siftmill.sources.delimited import (
    Dialect,
    read_csv,
    infer_string_table,
    with_line_numbers,
)
from siftmill.sources.tables import TABLES_BY_NAME, Table

_ADDRESS_PATTERN = re.compile(r"(csv|parquet|table)(?:\[(.+?)\])?:(.+)", re.DOTALL)


def open_source(
    spark: SparkSession,
    address: str,
    table: Table | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read ``csv:<path>``, ``parquet:<path>`` or ``table:<catalog name>`` as a DataFrame.

    The result conforms to ``table`` if given. Otherwise the address may specify a schema as a
    declared table name or as DDL, e.g. ``csv[order_feed]:<path>`` or
    ``csv[id INT, code STRING]:<path>``. Without a schema, CSV columns are read as strings,
    because type inference would collapse codes such as ``01`` and ``1`` into one value.
    """
    if not (match := _ADDRESS_PATTERN.fullmatch(address)):
        raise DataError(
            f"an input starts with csv:, parquet: or table:, unlike {address!r}"
        )
    source_type, schema, location = match.groups()
    if schema and not table:
        table = TABLES_BY_NAME.get(schema) or Table(location, schema)
    if source_type == "csv":
        table = table or infer_string_table(spark, location, dialect)
        csv_df = read_csv(spark, location, table, dialect)
        return with_line_numbers(csv_df, table.arrival) if table.arrival else csv_df
    df = (
        spark.read.parquet(location)
        if source_type == "parquet"
        else spark.table(location)
    )
    return table.conform(df) if table else df


def run_sql(
    spark: SparkSession,
    query: str,
    sources: Mapping[str, DataFrame | str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Run ``query`` with each source registered as a temporary view, without preloading data.

    A source is a DataFrame, such as a previous result, or an address for ``open_source``. The
    views exist only during query analysis, and must not clash with existing temporary views.
    """
    with ExitStack() as stack:
        for name, source in sources.items():
            df = (
                open_source(spark, source, dialect=dialect)
                if isinstance(source, str)
                else source
            )
            df.select("*").createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(query)
