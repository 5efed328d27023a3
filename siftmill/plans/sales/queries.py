"""Store sales jobs that run on the ``sales_raw`` table of a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from siftmill.plans.sales import cleaning, validated
from siftmill.sources.delimited import ROUND_TRIP_DIALECT
from siftmill.sources.landing import land
from siftmill.sources.tables import SALES_RAW
from siftmill.workspace import scratch_path


def sales_first_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the first five raw lines in arrival order."""
    return cleaning.get_first_lines(SALES_RAW.load(spark, warehouse))


def sales_cleaned(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the parsed, valid sales lines with their sales amount."""
    return cleaning.clean_lines(SALES_RAW.load(spark, warehouse))


def sales_cleaning_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay the lines as CSV through the cleaning job and return the written product totals."""
    source_path = land(SALES_RAW.load(spark, warehouse))
    return cleaning.run(
        spark, source_path, scratch_path(spark, "sales"), ROUND_TRIP_DIALECT
    )["sales_summary"]


def sales_contract_violations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the first failed check of each rejected upload, with the invalid values."""
    return validated.find_violations(SALES_RAW.load(spark, warehouse))


def validated_sales_cleaned(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the parsed lines of accepted uploads, deduplicated and then filtered."""
    return validated.get_accepted_lines(SALES_RAW.load(spark, warehouse))


def validated_sales_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay the uploads as CSV through the validation job and return the written summary."""
    source_path = land(SALES_RAW.load(spark, warehouse))
    output_path = scratch_path(spark, "sales")
    return validated.run(spark, source_path, output_path, dialect=ROUND_TRIP_DIALECT)[
        "sales_summary"
    ]
