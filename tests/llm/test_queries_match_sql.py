"""Tests that corpus jobs with a reference SQL query return the same rows as that query."""

import pytest

from tests.support.compare import assert_matches_sql
from vitalstar.llm import queries


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicates,
        queries.nearest_embeddings,
        queries.benchmark_contamination,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, job.__name__)
