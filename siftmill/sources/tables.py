"""Explicit schemas for the raw inputs. Readers never use schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from siftmill.operators.quality import require_columns


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Return an empty, typed DataFrame that the optimiser can prune from joins and unions."""
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name)
        for column in StructType.fromDDL(ddl)
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))


@dataclass(frozen=True, eq=False)
class Table:
    """A named schema and the variations allowed in its source files.

    Files may omit the ``optional`` columns and use the header names in ``aliases``. They may
    also omit ``arrival``, the ordering column, in which case file order is used.
    """

    name: str
    ddl: str
    arrival: str | None = None
    optional: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def required(self) -> list[str]:
        return [
            name
            for name in self.schema.names
            if name not in (self.arrival, *self.optional)
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast ``df`` to the schema; raise ``MissingColumnsError`` on missing columns."""
        require_columns(df.columns, self.schema.names, self.name)
        return df.to(self.schema)

    def load(self, spark: SparkSession, warehouse: str) -> DataFrame:
        """Read ``<warehouse>/<name>.parquet``, which may be a single file or a directory."""
        return self.conform(spark.read.parquet(f"{warehouse}/{self.name}.parquet"))


ORDER_RECORDS = Table(
    "order_records",
    "order_id STRING, customer_id STRING, order_date STRING, product_id STRING, category STRING,"
    " quantity BIGINT, unit_price DECIMAL(18,2), region STRING, payment_method STRING,"
    " status STRING",
    optional=("payment_method",),
)
ORDER_FEED = Table(
    "order_feed",
    f"line_no BIGINT, feed_date DATE, {ORDER_RECORDS.ddl}",
    arrival="line_no",
    optional=("feed_date", "payment_method"),
)
SALES_RAW = Table(
    "sales_raw",
    "line_no BIGINT, batch_id BIGINT, order_id STRING, product_id STRING, product_name STRING,"
    " category STRING, quantity STRING, unit_price STRING, order_date STRING, customer_id STRING",
    arrival="line_no",
)
ORDER_DOCUMENTS = Table("order_documents", "doc_no BIGINT, body STRING")
PRODUCT_SNAPSHOTS = Table(
    "product_snapshots",
    "product_id STRING, snapshot_date DATE, product_name STRING, category STRING, price BIGINT,"
    " stock BIGINT, status STRING, updated_at DATE",
    optional=("snapshot_date",),
)
PRODUCT_CHANGE_LOG = Table(
    "product_change_log",
    "change_id BIGINT, product_id STRING, action STRING, changed_at TIMESTAMP_NTZ,"
    " product_name STRING, category STRING, price BIGINT, stock BIGINT, status STRING",
)
REQUEST_LOG = Table(
    "request_log",
    "logged_at TIMESTAMP_NTZ, user_id STRING, endpoint STRING, status_code INT,"
    " response_time_ms BIGINT",
    aliases={"timestamp": "logged_at"},
)
ACCESS_LOG = Table(
    "access_log",
    "user_id STRING, logged_at STRING, page STRING, action STRING, duration_sec BIGINT,"
    " status_code INT",
    aliases={"timestamp": "logged_at"},
)
APP_LOG_LINES = Table("app_log_lines", "line_no BIGINT, line STRING")
HR_DEPARTMENTS = Table(
    "hr_departments", "dept_id STRING, dept_name STRING, manager_id STRING"
)
HR_EMPLOYEES = Table(
    "hr_employees", "emp_id STRING, name STRING, dept_id STRING, hire_date DATE"
)
HR_ATTENDANCE = Table(
    "hr_attendance",
    "emp_id STRING, work_date DATE, clock_in STRING, clock_out STRING, status STRING",
    aliases={"date": "work_date"},
)
API_RESPONSES = Table(
    "api_responses",
    "response_no BIGINT, site_id BIGINT, endpoint STRING, page INT, http_status INT, body STRING",
)

TABLES_BY_NAME = {
    table.name: table
    for table in (
        ORDER_RECORDS,
        ORDER_FEED,
        SALES_RAW,
        ORDER_DOCUMENTS,
        PRODUCT_SNAPSHOTS,
        PRODUCT_CHANGE_LOG,
        REQUEST_LOG,
        ACCESS_LOG,
        APP_LOG_LINES,
        HR_DEPARTMENTS,
        HR_EMPLOYEES,
        HR_ATTENDANCE,
        API_RESPONSES,
    )
}
