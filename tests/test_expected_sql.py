"""Tests comparing each SQL-expressible query with its reference SQL run in DuckDB."""

import re
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from bonusbook.queries.expected import has_expected_sql
from bonusbook.queries.listing import QUERIES
from tests.support.compare import (
    to_multiset,
    expected_rows,
    expected_types,
    get_physical_plan,
)

# Maps each scenario to its Spark session and data directory fixture names.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "dirty": ("spark", "dirty_dir"),
    "dirty_at_scale": ("spark_at_scale", "dirty_dir"),
    "house_account_at_scale": ("spark_at_scale", "house_account_dir"),
    "empty": ("spark", "empty_dir"),
}
UNSCALABLE_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


class QueryResult(NamedTuple):
    types: list[tuple[str, str]]
    rows: Counter
    plan: str


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request) -> Iterator[tuple[str, dict[str, Future[QueryResult]]]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    spark, data_dir = map(request.getfixturevalue, SCENARIOS[request.param])

    def run_query(query: str) -> QueryResult:
        df = QUERIES[query](spark, data_dir)
        return QueryResult(df.dtypes, to_multiset(df), get_physical_plan(df))

    tests = request.session.items
    cases = (test.callspec.params for test in tests if test.module is request.module)
    selected_queries = [
        case["query"] for case in cases if case["scenario"] == request.param
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield data_dir, {
            query: pool.submit(run_query, query) for query in selected_queries
        }


@pytest.mark.parametrize("query", list(filter(has_expected_sql, QUERIES)))
def test_query_matches_reference_sql(scenario, query):
    data_dir, futures = scenario
    result = futures[query].result()
    assert result.types == expected_types(query, data_dir)
    assert result.rows == expected_rows(query, data_dir)
    assert "Scan" in result.plan
    assert not UNSCALABLE_OPERATOR_PATTERN.search(result.plan)
