"""End-to-end job tests: compare with the reference SQL on sample data, and run on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.support import (
    LandingFolder,
    assert_frames_equal,
    get_physical_plan,
    run_reference_query,
)
from tillhouse.catalog import get_all_jobs
from tillhouse.reference_sql import load_reference_statements

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in load_reference_statements()]

# These jobs return one row per table, rule or other fixed item, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "daily_run": 5,
    "daily_run_restart": 5,
    "quarantine_replay": 5,
    "rule_failure_counts": 23,
    "price_threshold_sweep": 5,
}


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, tmp_path_factory):
    """Run the jobs for the selected tests concurrently, since a single job leaves most cores idle."""
    folders = {
        "sample": sample_dir,
        "empty": LandingFolder(spark, str(tmp_path_factory.mktemp("empty"))).folder,
    }

    def run_job(name, data):
        result = JOBS[name](spark, folders[data])
        return result, result.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        inherit_session = inheritable_thread_target(spark)
        yield {
            (case["name"], case["data"]): pool.submit(inherit_session(run_job), **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "data"), [(name, "sample") for name in JOBS_WITH_REFERENCE_SQL]
)
def test_job_matches_reference_sql(runs, sample_dir, name, data):
    result, arrow_table = runs[name, data].result()
    assert_frames_equal(arrow_table, run_reference_query(sample_dir, name))
    plan = get_physical_plan(result)
    assert not [
        operator
        for operator in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
        if operator in plan
    ]


@pytest.mark.parametrize(("name", "data"), [(name, "empty") for name in JOBS])
def test_job_handles_empty_input(runs, name, data):
    _, arrow_table = runs[name, data].result()
    assert len(arrow_table) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
