"""Test that every job with a DuckDB reference query returns the same rows as that query."""

import pytest

from pagekin.cli import get_all_jobs
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    run_jobs_concurrently,
    run_sql,
    settings,
    get_reference_sql,
)

JOBS_WITH_SQL = [job for job in get_all_jobs().values() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def sample_results(request, sample_dir):
    return run_jobs_concurrently(request, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with settings(spark, TINY_LIMITS):
        return run_jobs_concurrently(request, awkward_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_reference_sql_on_sample_data(sample_results, sample_dir, job):
    assert_same_rows(
        sample_results[job].result(), run_sql(sample_dir, get_reference_sql(job))
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_across_many_tasks(
    awkward_results, awkward_dir, job
):
    expected = run_sql(awkward_dir, get_reference_sql(job))
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[job].result(), expected)
