"""Check queries that have reference SQL against DuckDB on supplied, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flowsieve.plans import captures_sql, evaluation_sql, features_sql
from flowsieve.plans.catalog import get_named_queries
from tests.compare import assert_matches_sql

QUERIES = get_named_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (captures_sql, features_sql, evaluation_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(spark, any_dir, many_partitions):
    """Run the comparisons for one dataset concurrently, since each leaves most cores idle."""

    def compare_query(name):
        assert_matches_sql(QUERIES[name](spark, any_dir), STATEMENTS[name], any_dir)

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_query, name) for name in STATEMENTS}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
