"""Compare every query that has a SQL equivalent against its reference SQL, row by row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from boardsift.catalog import QUERIES
from boardsift.statements import load_sql_statements
from tests.support import assert_matches_sql

STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, mixed_tables):
    """Run the selected comparisons concurrently, since query planning dominates Spark's runtime on small tables."""

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, mixed_tables), STATEMENTS[name], mixed_tables
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
