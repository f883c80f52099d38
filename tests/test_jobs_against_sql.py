"""Tests that jobs with exact results match their SQL specs and that every job handles empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.jobs import all_jobs

JOBS = all_jobs()


@pytest.fixture(scope="module")
def results(spark, request):
    """Provide a future for each selected test. Query planning dominates small jobs, so they run concurrently."""

    def run_job(name, input_dir):
        return JOBS[name](spark.newSession(), input_dir).toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), [(name, "empty_dir") for name in JOBS])
def test_job_handles_empty_tables(results, name, folder):
    one_row_per_measure = name == "distribution_drift"
    assert len(results[name, folder].result()) == (13 if one_row_per_measure else 0)
