"""Page event cleaning and imputation of missing durations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, when

from siftmill.functions.text import recode
from siftmill.functions.times import parse_time
from siftmill.functions.web import is_error, path_segment
from siftmill.operators.impute import (
    compute_approx_medians,
    fill_nulls_by_group,
    median_fills,
)
from siftmill.plans.results import JobResult, finish
from siftmill.sources.outputs import publish, write_table
from siftmill.workspace import materialize

# Site sections that are renamed in reports.
SECTION_NAMES = {"products": "product"}


def parse_valid_events(log_df: DataFrame) -> DataFrame:
    """Parse ``logged_at`` and drop events with an invalid timestamp or a negative duration."""
    duration = col("duration_sec")
    parsed_df = log_df.withColumn("logged_at", parse_time("logged_at"))
    return parsed_df.filter(
        col("logged_at").isNotNull() & (duration.isNull() | (duration >= 0))
    )


def filter_successful_events(events: DataFrame) -> DataFrame:
    """Keep events with a known, non-error status code."""
    return events.filter(~is_error("status_code"))


def page_category() -> Column:
    """Return the site section for an event's page."""
    return recode(path_segment("page"), SECTION_NAMES)


def clean_events(log_df: DataFrame) -> DataFrame:
    """Return successful events with ``hour``, ``page_category`` and missing durations imputed.

    Imputation uses the exact median per action over all valid events, including failed requests.
    """
    events = parse_valid_events(log_df)
    medians = median_fills(events, "duration_sec", ["action"])
    imputed_df = fill_nulls_by_group(
        filter_successful_events(events), "duration_sec", medians, ["action"]
    )
    return imputed_df.withColumns(
        {"hour": hour("logged_at"), "page_category": page_category()}
    )


def run_approx_median_imputation(
    log_df: DataFrame, output_path: str, accuracy: int = 1000
) -> JobResult:
    """Write all valid events, imputing missing durations with an approximate median.

    ``fills`` reports each action's known, missing and imputed duration counts and its fill value.
    """
    events = parse_valid_events(log_df)
    events_with_action = events.dropna(subset=["action"])
    medians = materialize(
        compute_approx_medians(events_with_action, "duration_sec", ["action"], accuracy)
    )
    imputed_df = fill_nulls_by_group(
        events, "duration_sec", medians.select("action", "fill_value"), ["action"]
    )
    filled_count = when(col("fill_value").isNull(), 0).otherwise(col("missing_count"))
    imputation_summary = medians.withColumn("filled_count", filled_count).select(
        "action", "known_count", "missing_count", "filled_count", "fill_value"
    )
    outputs = publish(
        {"events": imputed_df, "fills": imputation_summary}, output_path, write_table
    )
    return finish("approximate median fill", outputs)
