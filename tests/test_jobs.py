"""Check every job against its SQL spec on sample data, edge-case data (using large-scale settings) and empty feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillhouse.jobs import JOBS
from tillhouse.specs import get_spec_sql

SETUPS = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark_at_scale", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def check(job, spark, folder):
    result_df = job(spark, folder)
    spec_sql = get_spec_sql(job)
    if spec_sql:
        assert_matches_sql(result_df, folder, spec_sql)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request):
    """Run the selected checks concurrently, since running jobs serially on such small inputs leaves cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["setup"]): pool.submit(
            check,
            JOBS[case["name"]],
            *map(request.getfixturevalue, SETUPS[case["setup"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_spec_sql(job)]
)
@pytest.mark.parametrize("setup", SETUPS)
def test_job_matches_sql_spec(checks, name, setup):
    checks[name, setup].result()


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not get_spec_sql(job)]
)
@pytest.mark.parametrize("setup", ["odd", "empty"])
def test_job_without_sql_spec_handles_edge_case_and_empty_feeds(checks, name, setup):
    checks[name, setup].result()
