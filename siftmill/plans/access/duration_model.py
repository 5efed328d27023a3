"""Event duration prediction from the action and page category.

The model is a hierarchy of medians of ln(1 + duration): overall, per action, and per action and
page category. Each estimate is shrunk towards its parent, more strongly for smaller samples, so
rare and unseen combinations fall back smoothly. Medians minimise absolute error, the evaluation
metric, and are robust to outliers such as a browser tab left open for hours.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    grouping_id,
    lit,
    log1p,
    percentile,
    rint,
    struct,
    when,
)

from siftmill.functions.times import date_literal
from siftmill.operators.joins import lookup_join
from siftmill.plans.access.cleaning import (
    page_category,
    parse_valid_events,
    filter_successful_events,
)
from siftmill.plans.results import JobResult, finish
from siftmill.workspace import materialize_with_metrics

# Event count at which a group's median and its parent's estimate have equal weight.
PRIOR_EVENTS = 2.0

# Bins are about 1% wide, so a histogram of 64-bit durations has at most 4,400 bins.
BINS_PER_UNIT = 100

# Values of ``grouping_id`` in a rollup by action and page category.
_CELL, _ACTION, _OVERALL = 0, 1, 3


@dataclass(frozen=True)
class DurationModel:
    """Fitted ``medians`` for each hierarchy level and the ``overall`` median, on the log scale."""

    medians: DataFrame
    overall: float

    @staticmethod
    def fit(events: DataFrame) -> "DurationModel":
        """Fit the model on events with a non-null duration, building histograms in one pass."""
        log_duration = rint(log1p("duration_sec") * BINS_PER_UNIT) / BINS_PER_UNIT
        medians = (
            events.dropna(subset=["duration_sec"])
            .groupBy(
                "action",
                page_category().alias("page_category"),
                log_duration.alias("bin"),
            )
            .count()
            .rollup("action", "page_category")
            .agg(
                grouping_id().alias("level"),
                F.sum("count").alias("events"),
                percentile("bin", 0.5, col("count")).alias("median"),
            )
        )
        overall_median = F.max(when(col("level") == _OVERALL, col("median")))
        medians, metrics = materialize_with_metrics(medians, overall=overall_median)
        return DurationModel(medians, metrics["overall"] or 0.0)

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``predicted_duration`` and the per-action ``median_duration`` as a baseline."""
        joined_df = events.withColumn("page_category", page_category())
        for level, keys in (
            (_ACTION, ["action"]),
            (_CELL, ["action", "page_category"]),
        ):
            level_stats = self.medians.filter(col("level") == level)
            level_stats = level_stats.select(
                *keys, struct("events", "median").alias(f"_level_{level}")
            )
            joined_df = lookup_join(
                joined_df, level_stats, keys, null_safe=level == _CELL
            )
        action_stats = col(f"_level_{_ACTION}")
        cell_stats = col(f"_level_{_CELL}")
        overall_median = lit(self.overall)
        return joined_df.select(
            *events.columns,
            expm1(
                _shrink_to_parent(
                    cell_stats, _shrink_to_parent(action_stats, overall_median)
                )
            ).alias("predicted_duration"),
            expm1(coalesce(action_stats["median"], overall_median)).alias(
                "median_duration"
            ),
        )


def _shrink_to_parent(group_stats: Column, parent_estimate: Column) -> Column:
    weight = group_stats["events"] / (group_stats["events"] + PRIOR_EVENTS)
    return coalesce(
        weight * group_stats["median"] + (1 - weight) * parent_estimate, parent_estimate
    )


def _mean_log_error(prediction_col: str) -> Column:
    return avg(F.abs(log1p(prediction_col) - log1p("duration_sec")))


def run_holdout_evaluation(log_df: DataFrame) -> JobResult:
    """Hold out the latest day, train on earlier days, and report model and baseline errors."""
    events = filter_successful_events(parse_valid_events(log_df)).drop("status_code")
    event_date = col("logged_at").cast("date")
    holdout_date = date_literal(events.agg(F.max(event_date)).first()[0])
    model = DurationModel.fit(events.filter(event_date < holdout_date))
    predictions, metrics = materialize_with_metrics(
        model.predict(events.filter(event_date == holdout_date)),
        model_error=_mean_log_error("predicted_duration"),
        median_error=_mean_log_error("median_duration"),
    )
    return finish(
        "duration model",
        {"predictions": predictions.drop("median_duration")},
        **metrics,
    )
