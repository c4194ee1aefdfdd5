"""Test jobs with exact results against their reference SQL on typical, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from namesieve.plans.catalog import JOBS, get_result_sql
from tests.support import assert_same_rows, get_physical_plan, run_sql


@pytest.fixture(scope="module")
def outcomes(request, spark, medium_dir, odd_dir, empty_dir):
    """Yield a future per selected case, run concurrently because small jobs are mostly idle."""
    data_dirs = {"usual": medium_dir, "odd": odd_dir, "empty": empty_dir}

    def run_case(name, tables):
        sql = get_result_sql(name)
        data_dir = data_dirs[tables]
        result_df = JOBS[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        return result_df.toArrow(), sql and run_sql(data_dir, sql)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_case, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_result_sql(name)])
def test_job_matches_reference_sql(outcomes, name, tables):
    actual, expected = outcomes[name, tables].result()
    assert_same_rows(actual, expected)
    assert tables == "empty" or len(actual) > 0


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if not get_result_sql(name)])
def test_job_without_reference_sql_handles_edge_case_and_empty_tables(
    outcomes, name, tables
):
    actual, _ = outcomes[name, tables].result()
    assert len(set(actual.column_names)) == actual.num_columns
