"""Compare every exact query with its DuckDB reference SQL on two test warehouses.

Query planning dominates runtime on small tables, so the comparisons run concurrently,
each in its own Spark session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import LARGE_DATA_SETTINGS
from tests.checked_queries import REFERENCE_SQL_BY_QUERY
from tests.comparing import assert_matches_sql

SETTINGS_BY_DATASET = {
    "sample": {},
    "awkward": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
}


@pytest.fixture(scope="module")
def comparisons(request, spark, warehouse, awkward_warehouse):
    """Submit a comparison for each selected test and yield the futures keyed by test name."""
    warehouse_paths = {"sample": warehouse, "awkward": awkward_warehouse}

    def run_comparison(query, data: str) -> None:
        session = spark.newSession()
        for key, value in SETTINGS_BY_DATASET[data].items():
            session.conf.set(key, value)
        assert_matches_sql(
            query(session, warehouse_paths[data]),
            REFERENCE_SQL_BY_QUERY[query],
            warehouse_paths[data],
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        test.name: pool.submit(run_comparison, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
@pytest.mark.parametrize("data", SETTINGS_BY_DATASET)
def test_query_matches_reference_sql(request, comparisons, query, data):
    comparisons[request.node.name].result()
