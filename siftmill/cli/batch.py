"""Full-refresh batch jobs that read all of their input and overwrite their output."""

import datetime
from argparse import Namespace

from pyspark.sql import SparkSession

from siftmill.cli.arguments import (
    OUTPUT_ARG,
    SOURCE_ARG,
    CommandRegistry,
    source_argument,
    make_argument,
    csv_options,
    date_argument,
    dialect_from_args,
)
from siftmill.plans import registry
from siftmill.plans.access import reports as access_reports
from siftmill.plans.applog import parsing as log_parsing
from siftmill.plans.applog import reports as log_reports
from siftmill.plans.catalogue import snapshots
from siftmill.plans.documents import loading
from siftmill.plans.gateway import traffic
from siftmill.plans.hr import attendance
from siftmill.plans.orders import cleaning as order_cleaning
from siftmill.plans.orders import analysis, ingest, load_test, rollup
from siftmill.plans.results import JobResult, finish
from siftmill.plans.sales import cleaning as sales_lines
from siftmill.plans.sales import validated
from siftmill.plans.staff import departments, salaries
from siftmill.sources import text
from siftmill.sources.adhoc import open_source, run_sql
from siftmill.sources.outputs import publish
from siftmill.sources.paged import (
    SITE_DIRECTORY,
    HttpService,
    PagedService,
    RecordedService,
    RetryPolicy,
)
from siftmill.sources.tables import API_RESPONSES, ORDER_FEED

commands = CommandRegistry()


@commands.add(
    SOURCE_ARG,
    OUTPUT_ARG,
    make_argument(
        "--slow-ms",
        type=int,
        default=traffic.SLOW_THRESHOLD_MS,
        help="longest time that is not slow",
    ),
    csv_options,
)
def request_log(spark: SparkSession, args: Namespace) -> JobResult:
    """Report per-endpoint traffic, latency and errors, and list slow requests from a CSV log."""
    return traffic.run(
        spark, args.source, args.output, args.slow_ms, dialect_from_args(args)
    )


@commands.add(SOURCE_ARG, OUTPUT_ARG, csv_options)
def access_log(spark: SparkSession, args: Namespace) -> JobResult:
    """Clean CSV page events, impute missing durations, and report per user and per hour."""
    return access_reports.run(spark, args.source, args.output, dialect_from_args(args))


@commands.add(
    SOURCE_ARG,
    OUTPUT_ARG,
    make_argument("--alert-percent", type=float, default=log_reports.ALERT_PERCENT),
)
def app_log(spark: SparkSession, args: Namespace) -> JobResult:
    """Report server metrics, endpoint rankings and per-minute error alerts from text logs."""
    return log_reports.run(spark, args.source, args.output, args.alert_percent)


@commands.add(SOURCE_ARG, OUTPUT_ARG)
def parse_app_log(spark: SparkSession, args: Namespace) -> JobResult:
    """Parse text logs into a typed table and quarantine malformed lines."""
    return log_parsing.run(text.read_numbered_lines(spark, args.source), args.output)


@commands.add(SOURCE_ARG, OUTPUT_ARG, csv_options)
def clean_sales(spark: SparkSession, args: Namespace) -> JobResult:
    """Drop invalid CSV sales lines and aggregate the rest by product."""
    return sales_lines.run(spark, args.source, args.output, dialect_from_args(args))


@commands.add(
    SOURCE_ARG,
    OUTPUT_ARG,
    make_argument(
        "--stop-on-violation",
        action="store_true",
        help="fail instead of rejecting uploads",
    ),
    csv_options,
)
def validate_sales(spark: SparkSession, args: Namespace) -> JobResult:
    """Reject CSV uploads that violate the data contract; aggregate the rest by category and date."""
    return validated.run(
        spark, args.source, args.output, args.stop_on_violation, dialect_from_args(args)
    )


@commands.add(
    make_argument("departments"),
    make_argument("employees"),
    make_argument("attendance"),
    OUTPUT_ARG,
    make_argument(
        "--wrap-overnight", action="store_true", help="let shifts end on the next day"
    ),
    csv_options,
)
def hr_attendance(spark: SparkSession, args: Namespace) -> JobResult:
    """Check referential integrity of three CSV inputs and sum hours by department and employee."""
    sources = args.departments, args.employees, args.attendance
    return attendance.run(
        spark, *sources, args.output, args.wrap_overnight, dialect_from_args(args)
    )


@commands.add(
    SOURCE_ARG,
    OUTPUT_ARG,
    make_argument(
        "--bundles",
        action="store_true",
        help="JSON Lines bundles, not one document a file",
    ),
    make_argument("--database", help="also enter the tables in this catalog database"),
)
def order_documents(spark: SparkSession, args: Namespace) -> JobResult:
    """Normalise nested JSON orders into three tables, and report spend and best sellers."""
    read_documents = (
        text.read_document_bundles if args.bundles else text.read_document_files
    )
    return loading.run(read_documents(spark, args.source), args.output, args.database)


STAFF_SERVICE_ARGS = (
    source_argument(
        "source", "the sites' site_id and base_url, or with --recorded their answers"
    ),
    OUTPUT_ARG,
    make_argument(
        "--recorded", action="store_true", help="replay recorded answers; call nothing"
    ),
    make_argument("--attempts", type=int, default=RetryPolicy.attempts),
    make_argument("--pause-seconds", type=float, default=RetryPolicy.pause_seconds),
    make_argument(
        "--connections", type=int, default=HttpService.connections, help="per endpoint"
    ),
)


def _build_staff_service(
    spark: SparkSession, args: Namespace
) -> tuple[PagedService, RetryPolicy]:
    retry_policy = RetryPolicy(args.attempts, args.pause_seconds)
    if args.recorded:
        return (
            RecordedService(open_source(spark, args.source, API_RESPONSES)),
            retry_policy,
        )
    sites_df = open_source(spark, args.source, SITE_DIRECTORY)
    return HttpService(sites_df, connections=args.connections), retry_policy


@commands.add(
    *STAFF_SERVICE_ARGS,
    date_argument("--as-of", "the day up to which service counts; today by default"),
)
def staff_api(spark: SparkSession, args: Namespace) -> JobResult:
    """Fetch staff from each site's paginated API, impute salaries, and report per department."""
    service, retry_policy = _build_staff_service(spark, args)
    return salaries.run(
        service, args.as_of or datetime.date.today(), args.output, retry_policy
    )


@commands.add(*STAFF_SERVICE_ARGS)
def department_master(spark: SparkSession, args: Namespace) -> JobResult:
    """Load each site's full department list into one table."""
    service, retry_policy = _build_staff_service(spark, args)
    return departments.run(service, args.output, retry_policy)


@commands.add(
    make_argument("old", help="the earlier CSV snapshot"),
    make_argument("new", help="the later CSV snapshot"),
    OUTPUT_ARG,
    make_argument(
        "--check-keys", action="store_true", help="stop if a product is listed twice"
    ),
    csv_options,
)
def compare_snapshots(spark: SparkSession, args: Namespace) -> JobResult:
    """Report which products were inserted, deleted, updated or left unchanged."""
    return snapshots.run(
        spark, args.old, args.new, args.output, args.check_keys, dialect_from_args(args)
    )


@commands.add(SOURCE_ARG, OUTPUT_ARG, csv_options)
def order_rollup(spark: SparkSession, args: Namespace) -> JobResult:
    """Validate and de-duplicate a CSV order feed, and report by category, region and hour."""
    return rollup.run(spark, args.source, args.output, dialect_from_args(args))


@commands.add(source_argument("source", "the order feed"), OUTPUT_ARG)
def quarantine_orders(spark: SparkSession, args: Namespace) -> JobResult:
    """Split the order feed into valid rows and rows that fail validation."""
    return order_cleaning.run_quarantine(
        open_source(spark, args.source, ORDER_FEED), args.output
    )


@commands.add(source_argument("source", "the order feed"), OUTPUT_ARG)
def export_orders(spark: SparkSession, args: Namespace) -> JobResult:
    """Export cleaned orders as CSV, sorted by region and descending revenue."""
    orders = order_cleaning.clean_orders(open_source(spark, args.source, ORDER_FEED))
    exported_df = analysis.export_sorted(orders, f"{args.output}/orders")
    return finish("sorted export", {"orders": exported_df})


@commands.add(SOURCE_ARG, OUTPUT_ARG)
def ingest_orders(spark: SparkSession, args: Namespace) -> JobResult:
    """Load date-partitioned order CSV files with schema drift into one typed table."""
    return ingest.run(spark, args.source, args.output)


@commands.add(
    make_argument("orders", type=int, help="number of distinct orders"),
    OUTPUT_ARG,
    make_argument(
        "--invalid-rate", type=float, default=load_test.FeedSpec.invalid_rate
    ),
    make_argument(
        "--all-invalid-rate", type=float, default=load_test.FeedSpec.all_invalid_rate
    ),
    make_argument(
        "--duplicate-rate", type=float, default=load_test.FeedSpec.duplicate_rate
    ),
    make_argument("--seed", type=int, default=load_test.FeedSpec.seed),
)
def generate_orders(spark: SparkSession, args: Namespace) -> JobResult:
    """Generate a load-test order feed with configurable rates of invalid and duplicate rows."""
    rates = args.invalid_rate, args.all_invalid_rate, args.duplicate_rate
    return load_test.run(
        spark, load_test.FeedSpec(args.orders, *rates, args.seed), args.output
    )


@commands.add(
    make_argument("statement", help="Spark SQL"),
    OUTPUT_ARG,
    make_argument(
        "sources", nargs="*", metavar="NAME=ADDRESS", help="as in old=csv[SCHEMA]:PATH"
    ),
    csv_options,
)
def sql(spark: SparkSession, args: Namespace) -> JobResult:
    """Run an ad hoc SQL query over named files and tables."""
    sources = dict(source.split("=", 1) for source in args.sources)
    result_df = run_sql(spark, args.statement, sources, dialect_from_args(args))
    return finish("SQL", publish({"answer": result_df}, args.output))


@commands.add(
    make_argument(
        "name",
        choices=sorted(registry.QUERIES),
        metavar="NAME",
        help="one of %(choices)s",
    ),
    make_argument("warehouse", help="folder of Parquet tables"),
    OUTPUT_ARG,
)
def query(spark: SparkSession, args: Namespace) -> JobResult:
    """Run a registered query against a warehouse directory and write the result as CSV."""
    result_df = registry.QUERIES[args.name](spark, args.warehouse)
    return finish(args.name, publish({args.name: result_df}, args.output))
