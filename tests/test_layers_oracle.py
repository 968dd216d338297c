"""Jobs agree with the DuckDB statements that state their results."""

from __future__ import annotations

import pytest

from fraudlake.plans import jobs
from fraudlake.plans.oracles import oracle_queries
from tests.oracle import assert_same_rows

ORACLES = oracle_queries()


def _job(name):
    return getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, small_dir, name):
    assert_same_rows(_job(name)(spark, small_dir), small_dir, ORACLES[name])


@pytest.mark.parametrize("name", [
    "dropped_by_dedup", "json_blob_errors", "validate_documents", "api_transaction_stats",
])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(_job(name)(spark, odd_dir), odd_dir, ORACLES[name])
