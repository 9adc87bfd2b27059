"""Tests that every job with reference SQL matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from vitalstar.jobs import all_jobs, sql_files

JOBS_WITH_SQL = sorted(set(all_jobs()) & set(sql_files()))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""

    def compare(job_name, folder):
        assert_matches_sql(
            all_jobs()[job_name](spark.newSession(), folder), folder, job_name
        )

    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
