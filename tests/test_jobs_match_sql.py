from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stated_jobs import SQL_BY_JOB
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def results(request, spark, odd_tables):
    """Yield a future for each selected job. Jobs mostly wait on tables this small, so several run concurrently."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(lambda job=job: job(spark, odd_tables).toArrow())
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_rows_and_schema_match_reference_sql(results, odd_tables, job):
    assert_matches_sql(results[job].result(), SQL_BY_JOB[job], odd_tables)
