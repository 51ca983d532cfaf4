"""Tests that jobs match their reference SQL, where available, and handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from moodmix.jobs import JOBS
from tests.support import assert_same_rows, run_sql, get_reference_sql

TABLE_INPUT_JOBS = [name for name in JOBS if name != "ingest_landed_files"]
JOBS_WITH_REFERENCE_SQL = [
    name for name in TABLE_INPUT_JOBS if get_reference_sql(JOBS[name])
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' jobs, keyed by job name and input fixture name.

    Small jobs spend most of their time waiting, so several run concurrently.
    """

    def run_job(name, input_dir):
        return JOBS[name](spark, input_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_job_matches_sql(request, results, data, name):
    expected = run_sql(get_reference_sql(JOBS[name]), request.getfixturevalue(data))
    assert len(expected) > 0
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("name", TABLE_INPUT_JOBS)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_handles_empty_tables(results, data, name):
    result = results[name, data].result()
    if name == "refresh_all_tables":
        assert result["n_rows"].to_pylist() == [0] * 7
    else:
        assert len(result) == 0
