"""Test that every job with an equivalent SQL query returns the same rows as DuckDB."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.plans import find_unscalable_operators
from tickwright.plans.registry import get_all_jobs, get_equivalent_sql

JOBS = {name: job for name, job in get_all_jobs().items() if get_equivalent_sql(job)}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_matches_equivalent_sql(spark, data, job):
    result = job(spark, data.path)
    expected = data.sql(get_equivalent_sql(job))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    assert not find_unscalable_operators(result)
