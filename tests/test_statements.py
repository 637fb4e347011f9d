"""Compare each query's result with its reference SQL, run on another engine."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.catalog import QUERIES
from ledgerloom.statements import get_query_sql
from tests.chain import write_tables
from tests.comparing import assert_matches_sql, disable_broadcast_joins

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="module")
def empty_root(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def compare(spark, name: str, root: str) -> None:
    result_df = QUERIES[name](spark.newSession(), root)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert_matches_sql(result_df, root, get_query_sql(QUERIES[name]))


@pytest.fixture(scope="module", params=["sample_root", "rough_root", "empty_root"])
def comparisons(request, spark):
    """Futures for the selected comparisons on one warehouse, run concurrently because small jobs leave cores idle."""
    root = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.param == "rough_root":
            disable_broadcast_joins(patch)
        return {name: pool.submit(compare, spark, name, root) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_root, name):
    assert QUERIES[name](spark, empty_root).collect() == []
