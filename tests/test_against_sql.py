"""Test that every job with a reference SQL query returns the same columns and rows as that query."""

import pytest

from sheetpanel.cli import discover_jobs
from sheetpanel.crosscheck import has_sql
from tests.compare import assert_matches_sql

SQL_JOBS = {name: job for name, job in discover_jobs().items() if has_sql(name)}


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(SQL_JOBS[name](spark, data_dir), name, data_dir)
