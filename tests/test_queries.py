"""Compare queries with their reference SQL, and check that those with no SQL equivalent handle empty input."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, connect_duckdb, physical_plan
from wardlight.plans.catalog import QUERIES


@pytest.fixture(scope="module", params=["awkward", "sample", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def outcomes(spark, tables, selected, request):
    """Run the selected comparisons on one dataset concurrently, since each mostly waits on small Spark jobs."""
    if tables == "sample":
        data_dir = str(request.getfixturevalue("data_root") / "sf0.01")
    else:
        data_dir = request.getfixturevalue(f"{tables}_dir")

    def validate_query(name: str) -> int:
        result_df = QUERIES[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
        )
        return assert_matches_sql(result_df, connect_duckdb(data_dir), STATEMENTS[name])

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(validate_query, name)
            for dataset, name in selected(test_matches_sql)
            if dataset == tables
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql(outcomes, tables, name):
    assert outcomes[name].result() > 0 or tables == "empty"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == 0
