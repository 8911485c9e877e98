"""Tests that queries match their reference .sql files on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from watchmill.queries import specification
from watchmill.queries.index import get_all_queries

QUERIES_WITH_SQL = [
    name for name in get_all_queries() if specification.has_statement(name)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected comparisons concurrently, since one small query cannot saturate the cores."""

    def run_comparison(name: str, folder: str) -> None:
        result_df = get_all_queries()[name](spark, folder)
        assert_matches_sql(result_df, specification.load_statement(name), folder)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, dataset): pool.submit(
            run_comparison, name, request.getfixturevalue(f"{dataset}_folder")
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_all_queries().values())
