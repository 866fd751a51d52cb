"""Check that every job with a DuckDB reference query matches it on columns, types and rows."""

import pytest

from shelfscope.cli import JOBS
from shelfscope.plans.sql import load_statements
from shelfscope.session import run_concurrently
from tests.support import assert_matches_sql

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql_on_all_datasets(spark, folders, name):
    def assert_job_matches_sql(folder):
        assert_matches_sql(JOBS[name](spark, folder), STATEMENTS[name], folder)

    run_concurrently(spark, assert_job_matches_sql, folders.values())
