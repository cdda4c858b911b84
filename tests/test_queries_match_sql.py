"""Check that every query expressible in SQL matches its reference statement, with and without hot keys."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from gaugeflow.plans.registry import get_named_queries, get_sql_statements
from tests.tables import assert_same_table, run_sql

QUERIES = get_named_queries()
STATEMENTS = get_sql_statements()

# These queries exercise code paths that no smaller test covers: hot keys and join sides too large to broadcast.
STRESS_TEST_QUERIES = [
    "coordinate_outliers",
    "identical_series",
    "number_stations",
    "overlapping_basin_files",
    "publish_quality_flags",
    "reading_revisions",
    "station_sheet_history",
    "validate_readings",
]


def run_cases_concurrently(
    request, test_func: Callable, run_query: Callable[[str], pa.Table]
) -> Iterator[dict[str, Future]]:
    """Run the queries for a test's selected cases in a thread pool, since one small query leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.obj is test_func
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from run_cases_concurrently(
        request,
        test_query_matches_sql,
        lambda name: QUERIES[name](spark, data_dir).toArrow(),
    )


@pytest.fixture(scope="module")
def strained_results(request, strained, small_data_dir):
    def run_query(name: str) -> pa.Table:
        return QUERIES[name](strained, small_data_dir).toArrow()

    yield from run_cases_concurrently(
        request, test_query_with_hot_keys_matches_sql, run_query
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(name, results, data_dir):
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)


@pytest.mark.parametrize("name", STRESS_TEST_QUERIES)
def test_query_with_hot_keys_matches_sql(name, strained_results, small_data_dir):
    assert_same_table(
        strained_results[name].result(), run_sql(small_data_dir, STATEMENTS[name])
    )
