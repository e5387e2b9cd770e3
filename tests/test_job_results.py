"""Test each job's output against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_rows, get_physical_plan, run_sql, get_reference_sql
from tickweave.jobs.catalog import all_jobs

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected tests' jobs concurrently, since one small job would leave cores idle."""

    def run_job(name: str, data_dir: str):
        result_df = JOBS[name](spark.newSession(), data_dir)
        return result_df, result_df.toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "extreme_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, runs, name, tables):
    result_df, result = runs[name, tables].result()
    expected = run_sql(request.getfixturevalue(tables), get_reference_sql(JOBS[name]))
    assert expected.num_rows, "the tables do not exercise this job"
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in get_physical_plan(result_df)
    assert result.column_names == expected.column_names
    assert_rows(result, expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(empty_dir, runs, name, tables):
    _, result = runs[name, tables].result()
    if name in JOBS_WITH_SQL:
        expected = run_sql(empty_dir, get_reference_sql(JOBS[name]))
        assert result.column_names == expected.column_names
        assert_rows(result, expected)
    else:
        assert result.num_rows == 0
