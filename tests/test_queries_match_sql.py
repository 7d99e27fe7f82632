"""Check that every query with a fixed expected result exactly matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetsnap.catalog import discover_queries
from fleetsnap.expected_sql import load_sql_statements
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def assert_matches_sql(name, tables):
        assert_same_rows(
            QUERIES[name](spark, data_dirs[tables]),
            run_sql(data_dirs[tables], SQL_STATEMENTS[name]),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(assert_matches_sql, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    sorted(QUERIES.keys() - SQL_STATEMENTS.keys())
    + ["cluster_families", "library_history"],
)
def test_empty_input_returns_no_rows(spark, data_dirs, name):
    assert QUERIES[name](spark, data_dirs["empty"]).collect() == []
