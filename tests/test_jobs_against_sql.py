"""Compare each job that has a reference SQL query with that query on sample and edge-case data."""

import pytest

from holdfast.cli import discover_jobs
from holdfast.plans import sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in discover_jobs() if sql.exists(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(discover_jobs()[name](spark, data_dir), sql.load(name), data_dir)
