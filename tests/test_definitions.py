"""Check that every query with a SQL definition matches that definition on edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, run_sql
from tillhouse.catalog import queries
from tillhouse.definitions import definition, has_definition

QUERIES_WITH_SQL = sorted(filter(has_definition, queries()))


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_shop):
    """Run the selected comparisons concurrently, since each leaves most cores idle."""

    def check_query(name):
        assert_matches_sql(
            queries()[name](spark, odd_shop.path), definition(name), odd_shop.path
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_definition
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_definition(name, outcomes):
    outcomes[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sql_definition_returns_rows_on_edge_case_data(name, odd_shop):
    assert run_sql(definition(name), odd_shop.path).num_rows > 0
