"""Compare each named query with its DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tenderfx.catalog import get_named_queries
from tenderfx.plans.duckdb_sql import has_sql
from tests.helpers import to_arrow, assert_tables_equal, run_sql

QUERIES = get_named_queries()
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]

# The full queries already exercise the individual steps on the sample and empty tables.
DATA_FIXTURES_BY_MODULE = {
    "queries": ["sample_dir", "awkward_dir", "empty_dir"],
    "steps": ["awkward_dir"],
}
COMPARISON_CASES = [
    (name, fixture_name)
    for name in filter(has_sql, QUERIES)
    for fixture_name in DATA_FIXTURES_BY_MODULE[
        QUERIES[name].__module__.rpartition(".")[2]
    ]
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected queries concurrently up front, since one query leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return to_arrow(QUERIES[name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), COMPARISON_CASES)
def test_query_matches_reference_sql(request, results, name, data):
    assert_tables_equal(
        results[name, data].result(), run_sql(name, request.getfixturevalue(data))
    )
