"""Test every catalog query against its reference SQL on the sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward import write_test_tables
from tests.compare import assert_matches_sql, connect_duckdb
from towerlake.queries.catalog import discover_queries
from towerlake.queries.sql import load_sql, get_sql_path

QUERIES = discover_queries()

# Physical operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check(spark, name: str, folder: str) -> None:
    query = QUERIES[name]
    result_df = query(spark, folder)
    if get_sql_path(query).exists():
        assert_matches_sql(result_df, connect_duckdb(folder), load_sql(query))
    else:
        result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checks(
    request, spark, data_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since single-threaded query planning dominates on small tables."""
    folders = {
        "sample": data_dir,
        "awkward": write_test_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_test_tables(tmp_path_factory.mktemp("empty"), with_rows=False),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["extract"]): pool.submit(
            check, spark, case["name"], folders[case["extract"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(checks, name, extract):
    checks[name, extract].result()
