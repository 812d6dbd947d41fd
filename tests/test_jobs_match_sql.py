"""Tests that each job with a reference query in ``daypanel/plans/sql`` returns the same rows as that query."""

import pytest

from daypanel.errors import SplitError
from daypanel.plans import catalog, sql
from tests.support import assert_same_rows, query_duckdb

JOBS = {name: job for name, job in catalog.jobs().items() if sql.has_statement(name)}
JOBS_REQUIRING_BOTH_SPLITS = ("features_stage", "configured_run")


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.side_by_side
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_same_rows(
        JOBS[name](spark, sample_dir),
        query_duckdb(sample_dir, sql.load_statement(name)),
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_REQUIRING_BOTH_SPLITS]
)
@pytest.mark.side_by_side
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        JOBS[name](spark, empty_dir), query_duckdb(empty_dir, sql.load_statement(name))
    )


@pytest.mark.parametrize("name", JOBS_REQUIRING_BOTH_SPLITS)
def test_job_reports_missing_splits_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(SplitError, match="no train and no test rows"):
        JOBS[name](spark, empty_dir)
