"""Check every query against its SQL definition, including on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sirenlake import catalog
from sirenlake.sql import load_sql_definitions
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

QUERIES = catalog.discover_queries()
SQL_DEFINITIONS = load_sql_definitions("sirenlake")


@pytest.fixture(scope="module")
def runs(spark, request):
    """Submit the selected cases to a thread pool up front, since a single query leaves most cores idle."""

    def run_case(name, data_dir):
        query_df = QUERIES[name](spark, data_dir)
        return query_df, query_df.toArrow(), run_sql(data_dir, SQL_DEFINITIONS[name])

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_case, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(runs, name, tables):
    query_df, actual, expected = runs[name, tables].result()
    plan = get_physical_plan(query_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_same_rows(actual, expected)
