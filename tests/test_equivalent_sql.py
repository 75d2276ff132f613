"""Check that each registered query with equivalent SQL returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgepulse.registry import get_equivalent_sql, get_all_queries
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if get_equivalent_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, any_data):
    """Compare the selected queries concurrently in one Spark session and return futures by query name."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                assert_matches_sql, spark, QUERIES_WITH_SQL[name], any_data
            )
            for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
