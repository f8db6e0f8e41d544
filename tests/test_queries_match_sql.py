"""Test that every query with a DuckDB reference statement returns exactly the same results as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedmill.operators import execution
from feedmill.plans import sql
from feedmill.plans.registry import discover_queries
from tests.support.results import assert_matches_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["awkward_dir", "empty_dir", "tiny_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset and yield their futures, keyed by query name.

    Comparisons run concurrently because small jobs leave most cores idle.
    The realistic dataset (``tiny_dir``) is forced to use the query plans for large inputs.
    """
    data_dir = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, sql.load_statement(name)
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "tiny_dir":
            patch.setattr(execution, "SMALL_INPUT_BYTES", 0)
        pool = ThreadPoolExecutor(max_workers=5)
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - sql.names()))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
