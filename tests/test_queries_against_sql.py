"""Test that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from kerbside.queries import sql
from kerbside.queries.catalogue import QUERIES
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, configured, data_folder

QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


@pytest.fixture(scope="module", params=["sample", "awkward_as_if_huge"])
def comparisons(request, spark, awkward_folder) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    if request.param == "sample":
        folder, conf = data_folder("sf0.01"), {}
    else:
        folder, conf = awkward_folder, LARGE_SCALE_CONF
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folder), sql.load_statement(name), folder
        )

    with configured(spark, conf), ThreadPoolExecutor(4) as pool:
        yield {
            n: pool.submit(inheritable_thread_target(spark)(compare), n)
            for n in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
