"""Compare each query's result with its reference SQL.

Planning dominates the runtime on tables this small, so queries run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlake.operators.groups import GROUP_ROWS_SETTING
from matchlake.queries.catalog import QUERIES, has_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
# These queries report on tables or models, so they return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"publish_models": 7, "approx_column_profile": 60}


def submit_queries(request, session, data_dir):
    """Yield a dict of futures, keyed by query name, for the requesting class's selected tests."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample(request, spark, sample_dir):
    yield from submit_queries(request, spark, sample_dir)


@pytest.fixture(scope="class")
def on_awkward(request, spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "16")
    yield from submit_queries(request, session, awkward_dir)


@pytest.fixture(scope="class")
def on_empty(request, spark, empty_dir):
    yield from submit_queries(request, spark, empty_dir)


class TestSampleTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_result(self, on_sample, sample_dir, name):
        assert_matches_sql(on_sample[name].result(), name, sample_dir)


class TestAwkwardTablesWithHotKeysSplit:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_result(self, on_awkward, awkward_dir, name):
        assert_matches_sql(on_awkward[name].result(), name, awkward_dir)


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, on_empty, empty_dir, name):
        if has_sql(name):
            assert_matches_sql(on_empty[name].result(), name, empty_dir)
        else:
            assert on_empty[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
                name, 0
            )
