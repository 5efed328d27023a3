"""Jobs that use approximate aggregations or statistical models."""

from argparse import Namespace

from pyspark.sql import SparkSession

from siftmill.cli.arguments import (
    OUTPUT_ARG,
    SOURCE_ARG,
    CommandRegistry,
    source_argument,
    make_argument,
)
from siftmill.plans.access import cleaning, duration_model, visitors
from siftmill.plans.applog import anomalies
from siftmill.plans.applog.parsing import parse_requests
from siftmill.plans.results import JobResult, finish
from siftmill.sources.adhoc import open_source
from siftmill.sources.outputs import publish
from siftmill.sources.tables import ACCESS_LOG
from siftmill.sources.text import read_lines

commands = CommandRegistry()

PAGE_EVENTS_ARG = source_argument("source", "the access log")


@commands.add(PAGE_EVENTS_ARG, OUTPUT_ARG)
def count_visitors(spark: SparkSession, args: Namespace) -> JobResult:
    """Store hourly cardinality sketches and estimate distinct users per hour and day."""
    return visitors.run(open_source(spark, args.source, ACCESS_LOG), args.output)


@commands.add(PAGE_EVENTS_ARG, OUTPUT_ARG)
def fill_durations(spark: SparkSession, args: Namespace) -> JobResult:
    """Impute missing durations with the approximate median per action."""
    return cleaning.run_approx_median_imputation(
        open_source(spark, args.source, ACCESS_LOG), args.output
    )


@commands.add(PAGE_EVENTS_ARG, OUTPUT_ARG)
def predict_durations(spark: SparkSession, args: Namespace) -> JobResult:
    """Train on earlier days, predict the latest day's durations, and report the holdout error."""
    result = duration_model.run_holdout_evaluation(
        open_source(spark, args.source, ACCESS_LOG)
    )
    return JobResult(publish(result.outputs, args.output), result.figures)


@commands.add(
    SOURCE_ARG,
    OUTPUT_ARG,
    make_argument("--alert-score", type=float, default=anomalies.ALERT_SCORE),
)
def log_anomalies(spark: SparkSession, args: Namespace) -> JobResult:
    """Detect minutes in which a server or endpoint deviated from its baseline."""
    requests = parse_requests(read_lines(spark, args.source))
    anomalies_df = anomalies.detect_anomalous_minutes(requests, args.alert_score)
    return finish(
        "log anomalies", publish({"unusual_minutes": anomalies_df}, args.output)
    )
