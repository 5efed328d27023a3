"""Incremental loading by date, with checkpointing of the loaded dates."""

import datetime
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from siftmill.functions.base import all_of
from siftmill.functions.times import date_literal, is_in_dates
from siftmill.plans.results import log
from siftmill.sources.store import Commit, Store


def in_date_range(
    date_column: str, start: datetime.date | None, end: datetime.date | None
) -> Column:
    """Return an inclusive date range predicate. A bound of ``None`` leaves that side unbounded."""
    conditions = [col(date_column) >= date_literal(start)] if start else []
    return all_of(conditions + ([col(date_column) <= date_literal(end)] if end else []))


def collect_distinct_dates(df: DataFrame, date_column: str) -> list[datetime.date]:
    """Return the sorted distinct non-null dates. Their low cardinality makes collecting safe."""
    return sorted(
        row[0] for row in df.select(date_column).dropna().distinct().collect()
    )


def get_loaded_dates(store: Store) -> list[datetime.date]:
    """Return the dates already loaded into the store, in ascending order."""
    return [
        datetime.date.fromisoformat(iso_date)
        for iso_date in store.progress.get("dates", [])
    ]


def commit_date(store: Store, date: datetime.date) -> AbstractContextManager[Commit]:
    """Return a commit context manager that records ``date`` as loaded."""
    return store.commit(dates=[*store.progress.get("dates", []), date.isoformat()])


def load_by_date(
    df: DataFrame,
    date_column: str,
    store: Store,
    load_fn: Callable[[DataFrame, datetime.date, Commit], None],
    end_date: datetime.date | None = None,
) -> dict[str, int]:
    """Call ``load_fn`` on the rows of each new date up to and including ``end_date``.

    Dates are loaded in ascending order, one commit each. Late-arriving dates (older than the
    latest loaded date) are rejected with a warning, because the later state was computed
    without them. Returns the counts of loaded and rejected dates.
    """
    loaded_dates = get_loaded_dates(store)
    input_dates = collect_distinct_dates(
        df.filter(in_date_range(date_column, None, end_date)), date_column
    )
    pending_dates = [
        date for date in input_dates if not loaded_dates or date > loaded_dates[-1]
    ]
    late_dates = sorted(set(input_dates) - {*loaded_dates, *pending_dates})
    for date in late_dates:
        log.warning(
            "refused %s, which came after %s; rebuild the state to take it",
            date,
            loaded_dates[-1],
        )
    for date in pending_dates:
        with commit_date(store, date) as commit:
            load_fn(df.filter(is_in_dates(date_column, [date])), date, commit)
    return {"dates_loaded": len(pending_dates), "dates_refused": len(late_dates)}
